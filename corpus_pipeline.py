"""From raw documents to packed training sequences.

Each stage takes a session, the documents its predecessor kept and the folder of the
tables. Its result is written as Parquet and read again for the next one, so a
stage can be run anew without those before it. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetopics.llm import jaccard_join, mixing, packing, personal_data, toxicity
from notetopics.llm.components import sized_broadcast
from notetopics.session import stored
from notetopics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; null and empty texts stay."""
    labels = read_table(spark, sf_dir, "labels")
    model, _ = toxicity.train(docs, labels.where(~toxicity.in_fold(F.col("doc_id"), 5)))
    return docs.where(model.score(F.col("text").cast("string")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    It stays once, however often it was delivered; of rows with one id the longest text
    stays. Rows with a null id stay once for each text.
    """
    groups = jaccard_join.similar_documents(docs)
    copies = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    left = docs.join(sized_broadcast(copies), "doc_id", "left_anti").select(*docs.columns)
    # only rows that may be repeated are shuffled with their texts
    again = sized_broadcast(stored(docs.where("doc_id is not null").groupBy("doc_id").count()
                                   .where("count > 1").select("doc_id"), "again"))
    return (left.where("doc_id is not null").join(again, "doc_id", "left_anti").select(*docs.columns)
            .unionAll(_one_each(left.join(again, "doc_id", "left_semi").select(*docs.columns), "doc_id"))
            .unionAll(_one_each(left.where("doc_id is null"), "text")))


def _one_each(docs: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``: the longest text, and always the same of equally long ones."""
    rank = F.struct(-F.coalesce(F.length("text"), F.lit(-1)), F.xxhash64(*docs.columns))
    return (docs.groupBy(F.col(key).alias("_key")).agg(F.min_by(F.struct(*docs.columns), rank).alias("_row"))
            .select("_row.*"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return personal_data.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled to tempered shares of sources, languages and topics."""
    return mixing.sampled_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.packed_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
