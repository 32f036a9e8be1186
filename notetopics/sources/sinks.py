"""Writers for corpus files and topic results.

Corpora and per-document results are written in parallel, one file per
partition. Only the topic report, which is at most k * (n + 2) + 1 lines,
is gathered into a single file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Output folder names of the main job, under one output root.
TOPICS = "topics"
TOP_TOPICS_PER_DOC = "topTopicsPerDoc"
TOP_DOCS_PER_TOPIC = "topDocsPerTopic"
OUTPUTS = (TOPICS, TOP_TOPICS_PER_DOC, TOP_DOCS_PER_TOPIC)

# Fields that a corpus file holds in quotes, empty ones among them.
QUOTED = r'(?U)[,"\r\n]|^\s|\s\z|^\z'


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_corpus(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Header-less CSV, quotes doubled, text never trimmed, NULL as an empty field.

    A field is quoted when it holds a comma, a quote or a line break, or begins or
    ends with white space; an empty string is written as ``""``. Text must hold no
    line breaks (flatten it first) for the file to keep one record per line.
    """
    def field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(value.rlike(QUOTED), quoted).otherwise(value), F.lit(""))

    (df.select(F.concat_ws(",", *[field(c) for c in df.columns]).alias("line"))
     .write.mode(_mode(overwrite)).text(path))


def write_topic_report(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """The report (``line_no, line``) as one UTF-8 text file, lines in order."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode(_mode(overwrite)).text(path))


def write_rows(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Typed rows as Parquet, one file per partition."""
    df.write.mode(_mode(overwrite)).parquet(path)


def read_topic_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report back as ``line_no, line`` in file order.

    The report is one small file, read as one partition, so the generated
    ids follow the file order.
    """
    text = spark.read.text(path).select(F.col("value").alias("line"))
    return text.select(F.monotonically_increasing_id().alias("_pos"), "line").select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"), "line")
