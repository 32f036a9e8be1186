"""Term statistics and the capped vocabulary.

Terms are counted with a hash aggregation that combines on the map side,
so the shuffle carries at most one row per term and partition, however
skewed the text is. The vocabulary is the top ``size`` terms by total count
with ties broken by the term itself (code-point order), never by data
layout; its size is bounded by ``size``, which is what lets later steps
broadcast it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint

# Number of terms the topic jobs keep.
VOCABULARY_SIZE = 10_000

# The frequent-items sketch errs by at most this many times N / tracked items.
SKETCH_ERROR = 3.5

# Above this many terms the vocabulary is joined by shuffle, not broadcast.
MAX_BROADCAST_TERMS = 2_000_000


def term_frequencies(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``term, term_count``: every occurrence of every term, over all documents."""
    return (tokens.select(F.explode(tokens_col).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("term_count")))


def group_top_terms(tokens: DataFrame, group_col: str, n: int,
                    tokens_col: str = "tokens") -> DataFrame:
    """``group, rank, term, term_count, corpus_count, share`` for every group.

    The n most frequent terms of each group (by count, then term), with the
    term's count over all groups and the share of it this group holds. A
    term with a share near 1 is one the group alone brings into the corpus.

    Counting is one hash aggregation by (group, term) with a map-side
    partial step, so a group holding a third of all tokens is still spread
    over every task. The corpus count is a window over the at most one row
    per group of each term. The per-group ranking is a row-number limit,
    which Spark runs as a partial top-n in every partition before the
    shuffle, so each partition sends at most n rows per group.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    counts = (tokens.select(F.col(group_col).alias("group"), F.explode(tokens_col).alias("term"))
              .groupBy("group", "term").agg(F.count(F.lit(1)).alias("term_count")))
    with_total = counts.select(
        "group", "term", "term_count",
        F.sum("term_count").over(Window.partitionBy("term")).alias("corpus_count"))
    by_count = Window.partitionBy("group").orderBy(F.col("term_count").desc(), F.col("term").asc())
    ranked = with_total.select("*", F.row_number().over(by_count).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        "group", F.col("rank").cast("int").alias("rank"), "term", "term_count",
        F.col("corpus_count").cast("long").alias("corpus_count"),
        (F.col("term_count") / F.col("corpus_count")).alias("share"))


def _ranked(frequencies: DataFrame) -> list:
    return [F.col("term_count").desc(), F.col("term").asc()]


def build_vocabulary(frequencies: DataFrame, size: int = VOCABULARY_SIZE,
                     materialize: bool = True) -> DataFrame:
    """``term_id, term, term_count`` of the ``size`` most frequent terms.

    ``term_id`` is the 0-based rank by count descending, then term. The
    top-``size`` selection runs as a bounded top-k in every partition before
    a single merge, so only ``size`` rows per partition move. The result is
    checkpointed (it is small and reused by every later step).
    """
    if size < 1:
        raise ValueError("vocabulary size must be at least 1")
    top = frequencies.orderBy(*_ranked(frequencies)).limit(size)
    vocab = top.select(
        (F.row_number().over(Window.orderBy(*_ranked(top))) - 1).cast("int").alias("term_id"),
        "term", F.col("term_count").cast("long").alias("term_count"))
    return checkpoint(vocab) if materialize else vocab


def vocabulary_lookup(vocab: DataFrame, size_hint: int) -> DataFrame:
    """The vocabulary marked for broadcast when its size bound allows it."""
    return F.broadcast(vocab) if size_hint <= MAX_BROADCAST_TERMS else vocab


def vocabulary_cutoff_ties(frequencies: DataFrame, vocab: DataFrame,
                           size: int = VOCABULARY_SIZE) -> DataFrame:
    """Terms tied at the cut with whether each one made it in.

    Empty when the vocabulary holds every term.
    """
    stats = vocab.agg(F.count(F.lit(1)).alias("n"), F.min("term_count").alias("c"))
    total = frequencies.agg(F.count(F.lit(1)).alias("n_terms"))
    cut = stats.crossJoin(total).where(F.col("n_terms") > F.col("n")).select("c")
    tied = frequencies.join(F.broadcast(cut), frequencies.term_count == cut.c, "left_semi")
    kept = vocab.select("term", F.lit(True).alias("in_vocabulary"))
    return (tied.join(F.broadcast(kept), "term", "left")
            .select("term", "term_count",
                    F.coalesce("in_vocabulary", F.lit(False)).alias("in_vocabulary")))


def approx_distinct_terms(tokens: DataFrame, tokens_col: str = "tokens",
                          rsd: float = 0.01) -> DataFrame:
    """``n_terms_est``: HyperLogLog++ estimate of the number of distinct terms.

    One pass, constant memory per partition; repeats never change a sketch.
    """
    return tokens.select(F.explode(tokens_col).alias("term")).agg(
        F.approx_count_distinct("term", rsd).cast("long").alias("n_terms_est"))


def approx_term_frequencies(tokens: DataFrame, tokens_col: str = "tokens",
                            support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """``term, est_count`` of frequent terms, approximately and in one pass.

    With N the number of all tokens, every term that makes up ``support`` of them is
    reported, none below ``support - error``, and estimates are off by less than half
    of ``error * N``. Spark's frequent-items sketch does the counting: it combines on
    the map side, and its size follows from ``error``, not from the number of terms.
    """
    tracked = ceil(2 * SKETCH_ERROR / error)
    # Terms at or above the reporting limit; no more can reach it.
    limit = support - error / 2
    found = tokens.select(F.explode(tokens_col).alias("term")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(term, {min(tracked, ceil(2 / limit))}, {tracked})").alias("top"))
    return found.select("n", F.inline("top")).where(F.col("count") >= F.lit(limit) * F.col("n")).select(
        F.col("item").alias("term"), F.col("count").cast("long").alias("est_count"))
