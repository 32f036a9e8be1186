"""Rankings and summaries over fitted topic weights.

Rankings compare weights rounded to nine decimals, then ids, so summation
noise in the last bits never decides a tie. Per-topic top-n rankings run as
windows with a row-number limit, which Spark executes as a partial top-n in
every partition before the shuffle (``WindowGroupLimit``), so only n rows
per topic and partition move even when one topic holds most documents.
Per-document rankings sort the k weights inside each row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Decimals a weight is rounded to before it is compared in a ranking.
RANK_DECIMALS = 9


def top_terms_per_topic(term_weights: DataFrame, vocab: DataFrame, n: int = 10) -> DataFrame:
    """``topic, rank, term_id, term, weight``: the n heaviest terms of each topic."""
    w = Window.partitionBy("topic").orderBy(F.round("weight", RANK_DECIMALS).desc(),
                                            F.col("term_id").asc())
    ranked = term_weights.select("topic", "term_id", "weight",
                                 F.row_number().over(w).alias("rank"))
    top = ranked.where(F.col("rank") <= n)
    return top.join(F.broadcast(vocab.select("term_id", "term")), "term_id", "inner").select(
        F.col("topic").cast("int").alias("topic"), F.col("rank").cast("int").alias("rank"),
        "term_id", "term", "weight")


def top_topics_per_document(doc_weights: DataFrame, k: int, n: int | None = None) -> DataFrame:
    """``doc_id, rank, topic, weight``: each document's topics by falling weight."""
    n = k if n is None else n
    per_doc = doc_weights.groupBy("doc_id").agg(F.collect_list(F.struct(
        (-F.round("weight", RANK_DECIMALS)).alias("key"), F.col("topic").cast("int")
        .alias("topic"), "weight")).alias("cells"))
    ranked = per_doc.select("doc_id", F.posexplode(F.slice(F.array_sort("cells"), 1, n))
                            .alias("pos", "cell"))
    return ranked.select("doc_id", (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("cell.topic").alias("topic"), F.col("cell.weight").alias("weight"))


def top_topics_from_state(docs: DataFrame, k: int, n: int | None = None) -> DataFrame:
    """Like :func:`top_topics_per_document`, straight from an EM document state.

    The state holds one row per document with k topic counts, so the
    ranking is a sort of k cells inside each row: no shuffle at all.
    """
    n = k if n is None else n
    total = F.col("n0")
    for t in range(1, k):
        total = total + F.col(f"n{t}")
    cells = F.array(*[F.struct(
        (-F.round(F.col(f"n{t}") / total, RANK_DECIMALS)).alias("key"),
        F.lit(t).alias("topic"), (F.col(f"n{t}") / total).alias("weight")) for t in range(k)])
    ranked = docs.select("doc_id", F.posexplode(F.slice(F.array_sort(cells), 1, n))
                         .alias("pos", "cell"))
    return ranked.select("doc_id", (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("cell.topic").alias("topic"), F.col("cell.weight").alias("weight"))


def top_documents_per_topic(doc_weights: DataFrame, n: int = 1) -> DataFrame:
    """``topic, rank, doc_id, weight``: documents with the largest share of each topic."""
    w = Window.partitionBy("topic").orderBy(F.round("weight", RANK_DECIMALS).desc(),
                                            F.col("doc_id").asc())
    ranked = doc_weights.select("topic", "doc_id", "weight",
                                F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        F.col("topic").cast("int").alias("topic"), F.col("rank").cast("int").alias("rank"),
        "doc_id", "weight")


def dominant_topic_sizes(top_topics: DataFrame, k: int) -> DataFrame:
    """``topic, n_docs``: how many documents each topic leads (all k topics)."""
    spark = top_topics.sparkSession
    topics = spark.range(k).select(F.col("id").cast("int").alias("topic"))
    led = top_topics.where(F.col("rank") == 1).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_docs"))
    return topics.join(F.broadcast(led), "topic", "left").select(
        "topic", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"))


def topic_token_shares(topic_tokens: DataFrame) -> DataFrame:
    """``topic, tokens, share``: each topic's expected tokens and corpus share."""
    total = topic_tokens.agg(F.sum("tokens").alias("_all"))
    return topic_tokens.crossJoin(F.broadcast(total)).select(
        F.col("topic").cast("int").alias("topic"), "tokens",
        (F.col("tokens") / F.col("_all")).alias("share"))


def topic_terms_with_corpus_counts(top_terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """Top terms with their corpus count and share of all vocabulary tokens."""
    total = vocab.agg(F.sum("term_count").alias("_all"))
    counts = vocab.select("term_id", "term_count").crossJoin(F.broadcast(total))
    return top_terms.join(F.broadcast(counts), "term_id", "inner").select(
        "topic", "rank", "term", "weight", "term_count",
        (F.col("term_count") / F.col("_all")).alias("share"))


def group_topic_profile(doc_weights: DataFrame, doc_groups: DataFrame, k: int,
                        keys: tuple[str, ...] = ("group",)) -> DataFrame:
    """``<keys>, topic, n_docs, mean_weight``: mean topic mixture per document group.

    ``doc_groups`` maps ``doc_id`` to the group columns ``keys``. The average
    is a plain hash aggregation (partial sums per partition), so a dominant
    group does not land in one task.
    """
    joined = doc_weights.join(doc_groups, "doc_id", "inner")
    return joined.groupBy(*keys, "topic").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("weight").alias("mean_weight"))


def topic_blocks(top_terms: DataFrame, top_topics: DataFrame, block_size: int) -> DataFrame:
    """``topic, block, terms, min_weight`` for a corpus planted in term-id blocks.

    ``block`` is ``term_id div block_size`` of the topic's top terms (NULL
    unless all share it), ``terms`` their words by term id and
    ``min_weight`` the smallest leading weight among documents the topic leads.
    """
    blocks = top_terms.groupBy("topic").agg(
        F.min(F.floor(F.col("term_id") / block_size)).alias("_lo"),
        F.max(F.floor(F.col("term_id") / block_size)).alias("_hi"),
        F.array_sort(F.collect_list(F.struct("term_id", "term"))).alias("_terms"))
    leads = top_topics.where(F.col("rank") == 1).groupBy("topic").agg(
        F.min("weight").alias("min_weight"))
    return blocks.join(leads, "topic", "left").select(
        F.col("topic").cast("int"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).cast("int").alias("block"),
        F.transform("_terms", lambda c: c["term"]).alias("terms"), "min_weight")
