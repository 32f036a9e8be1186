"""The stop-word file: one word per line, the word being the first CSV field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import csv_fields


def parse_stopword_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct lower-cased words from the first CSV field of every line.

    The field is not trimmed; empty lines and empty fields give nothing.
    Lower-casing is Spark's full Unicode rule, the same one the tokenizer
    applies to text, so comparing tokens with these words ignores case.
    """
    line = F.col(line_col)
    # A line whose quote never closes keeps the rest of the line as its word.
    first = F.when(csv_fields.is_unparsable(line),
                   F.regexp_extract(line, '^"((?s).*)$', 1)).otherwise(csv_fields.field(line, 1))
    words = lines.select(F.lower(first).alias("word"))
    return words.where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word file (or folder of files) as distinct words."""
    return parse_stopword_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def collect_stopwords(words: DataFrame) -> list[str]:
    """The words as a sorted list; a configuration file, whose words go to every task."""
    return sorted(r[0] for r in words.collect())
