"""Online variational LDA (Hoffman, Blei and Bach, 2010) with Spark ML.

Spark's ``LDA`` with the online optimizer samples a mini-batch of documents
per iteration, infers their topic mixtures on the executors and updates
the topic-term matrix (vocabulary size by k) on the driver. That matrix is
the only driver-side state, and it is bounded by the vocabulary size.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Online optimizer settings of the topic jobs: learning offset and decay.
LEARNING_OFFSET = 1024.0
LEARNING_DECAY = 0.51


def mini_batch_fraction(n_docs: int, max_iter: int) -> float:
    """``min(1, 2 / max_iter + 1 / n_docs)``: about two passes over the corpus."""
    if n_docs < 1 or max_iter < 1:
        raise ValueError("need at least one document and one iteration")
    return min(1.0, 2.0 / max_iter + 1.0 / n_docs)


def mini_batch_fraction_table(docs: DataFrame, max_iter: int) -> DataFrame:
    """``n_docs, max_iter, fraction`` computed over ``docs`` by Spark."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs")).select(
        F.col("n_docs").cast("long"), F.lit(max_iter).cast("int").alias("max_iter"),
        F.least(F.lit(1.0), F.lit(2.0 / max_iter) + F.lit(1.0) / F.col("n_docs"))
        .alias("fraction"))


def vectorize(tokens: DataFrame, vocab: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Add ``features``: raw count vectors over ``vocab`` (term_id order).

    The vocabulary is bounded by its size; it is read once on the driver to
    build Spark's ``CountVectorizerModel``, which then counts row by row.
    """
    terms = [r["term"] for r in vocab.orderBy("term_id").collect()]
    model = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens_col,
                                                 outputCol="features")
    return model.transform(tokens)


def merge_records(tokens: DataFrame) -> DataFrame:
    """``doc_id, tokens``: one row per document whose tokens arrive in several records."""
    return tokens.groupBy("doc_id").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))


def lda_online(vectors: DataFrame, k: int = 3, max_iter: int = 10, seed: int = 42,
               fraction: float | None = None, num_partitions: int | None = None,
               order_by: tuple[str, ...] = ("doc_id",)) -> LocalLDAModel:
    """Fit online LDA on ``features``; priors 1/k, no prior re-estimation.

    The fit samples documents per partition, so rows are first placed
    deterministically (hash of ``doc_id`` into a fixed number of partitions,
    sorted inside): the same seed, data and partitioning give the same model.
    """
    if k < 2 or max_iter < 1:
        raise ValueError("k must be at least 2 and max_iter at least 1")
    spark = vectors.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = vectors.repartition(n, "doc_id").sortWithinPartitions(*order_by)
    if fraction is None:
        fraction = mini_batch_fraction(placed.count(), max_iter)
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online",
              learningOffset=LEARNING_OFFSET, learningDecay=LEARNING_DECAY,
              subsamplingRate=fraction, optimizeDocConcentration=False,
              docConcentration=[1.0 / k] * k, topicConcentration=1.0 / k,
              featuresCol="features")
    return lda.fit(placed)


def online_term_weights(spark: SparkSession, model: LocalLDAModel,
                        vocab_size: int) -> DataFrame:
    """``term_id, topic, weight``: each topic's distribution over the vocabulary."""
    described = model.describeTopics(maxTermsPerTopic=vocab_size)
    return described.select(
        F.col("topic").cast("int").alias("topic"),
        F.inline(F.arrays_zip(F.col("termIndices").alias("term_id"),
                              F.col("termWeights").alias("weight")))).select(
        F.col("term_id").cast("int").alias("term_id"), "topic", "weight")
