"""Bag-of-words counts over the vocabulary.

Documents arrive one row per document with their token array. Tokens are
exploded next to their document and looked up in the broadcast vocabulary
(bounded by the vocabulary size), so the only shuffle is the count per
``(doc_id, term_id)``; when the documents are already hash-partitioned by
``doc_id`` (as ``distinct_notes`` leaves them) Spark reuses that partitioning
and the counts need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vocabulary import VOCABULARY_SIZE, vocabulary_lookup


def encode_terms(tokens: DataFrame, vocab: DataFrame, doc_col: str = "doc_id",
                 tokens_col: str = "tokens", size_hint: int = VOCABULARY_SIZE) -> DataFrame:
    """``doc_id, pos, term_id`` for every token occurrence in the vocabulary.

    ``pos`` is the token's 0-based position in the document's token array;
    positions of tokens outside the vocabulary are skipped, not renumbered.
    """
    exploded = tokens.select(F.col(doc_col).alias("doc_id"),
                             F.posexplode(tokens_col).alias("pos", "term"))
    lookup = vocabulary_lookup(vocab.select("term", "term_id"), size_hint)
    return exploded.join(lookup, "term", "inner").select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "term_id")


def count_vectors(tokens: DataFrame, vocab: DataFrame, doc_col: str = "doc_id",
                  tokens_col: str = "tokens", size_hint: int = VOCABULARY_SIZE) -> DataFrame:
    """``doc_id, term_id, cnt``: raw counts, one row per document and term present.

    Tokens outside the vocabulary are ignored; documents with no vocabulary
    term give no rows. No weighting or normalization.
    """
    exploded = tokens.select(F.col(doc_col).alias("doc_id"),
                             F.explode(tokens_col).alias("term"))
    lookup = vocabulary_lookup(vocab.select("term", "term_id"), size_hint)
    return (exploded.join(lookup, "term", "inner")
            .groupBy("doc_id", "term_id").agg(F.count(F.lit(1)).alias("cnt")))


def grouped_count_vectors(tokens: DataFrame, vocab: DataFrame, group_col: str,
                          tokens_col: str = "tokens",
                          size_hint: int = VOCABULARY_SIZE) -> DataFrame:
    """Counts summed over all documents of a group (for example a patient).

    Equals counting the group's concatenated text when the joining
    separator is not a letter, without ever building that text. The
    aggregation combines on the map side, and its key includes the term, so
    a group holding a large share of all rows is still spread over many
    tasks.
    """
    return count_vectors(tokens, vocab, doc_col=group_col, tokens_col=tokens_col,
                         size_hint=size_hint)


def sparse_vectors(docs: DataFrame, counts: DataFrame, vocab_size: int,
                   doc_col: str = "doc_id") -> DataFrame:
    """``doc_id, size, indices, values``: one sparse vector per document.

    Every document of ``docs`` appears, with empty arrays when it has no
    vocabulary term. Indices ascend; values are the counts as doubles.
    """
    packed = counts.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("term_id", F.col("cnt").cast("double")
                                             .alias("value")))).alias("entries"))
    ids = docs.select(F.col(doc_col).alias("doc_id"))
    joined = ids.join(packed, "doc_id", "left")
    entries = F.coalesce(F.col("entries"), F.array().cast(
        "array<struct<term_id:int,value:double>>"))
    return joined.select(
        "doc_id", F.lit(vocab_size).cast("int").alias("size"),
        F.transform(entries, lambda e: e["term_id"]).alias("indices"),
        F.transform(entries, lambda e: e["value"]).alias("values"))


def decode_terms(counts: DataFrame, vocab: DataFrame,
                 size_hint: int = VOCABULARY_SIZE) -> DataFrame:
    """``doc_id, term, cnt``: term ids mapped back to their words."""
    lookup = vocabulary_lookup(vocab.select("term_id", "term"), size_hint)
    return counts.join(lookup, "term_id", "inner").select("doc_id", "term", "cnt")


def document_token_lengths(tokens: DataFrame, counts: DataFrame, doc_col: str = "doc_id",
                           tokens_col: str = "tokens") -> DataFrame:
    """``doc_id, n_tokens, n_vocab_tokens`` for every document."""
    per_doc = counts.groupBy("doc_id").agg(F.sum("cnt").alias("n_vocab_tokens"))
    lengths = tokens.select(F.col(doc_col).alias("doc_id"),
                            F.size(tokens_col).cast("long").alias("n_tokens"))
    return lengths.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_tokens", F.coalesce("n_vocab_tokens", F.lit(0)).cast("long")
        .alias("n_vocab_tokens"))
