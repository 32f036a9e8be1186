"""Readers for the two corpus files the topic jobs consume.

* The patient corpus: header-less ``subject_id,text``, one patient per line
  (what the preparation step exports, one consolidated text per patient).
* The note corpus: header-less ``rowid,subjid,text``, one note per line.

Both are parsed line by line with the rules of ``functions.csv_fields``.
Every line is classified once; readers keep the good lines and the
quarantine keeps the rest with a reason, so no line is lost silently.
All of it is row-wise: no shuffle, and each line is parsed where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import csv_fields
from ..functions.numbers import parse_long


def _lines_from_path(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def classify_entity_lines(lines: DataFrame) -> DataFrame:
    """Every patient-corpus line with its parse: ``reason`` is NULL if kept.

    reason: ``unparsable`` (a quote never closes, or text follows a closing
    quote), ``field_count`` (not exactly two fields; a blank line has one)
    or ``bad_id`` (the first field is not a signed 64-bit integer).
    Adds ``id`` (the first field's text), ``subject_id`` and ``text``.
    """
    line = F.col("line")
    staged = lines.select(
        "*",
        csv_fields.is_unparsable(line).alias("_unparsable"),
        csv_fields.field_count(line).alias("_fields"),
    ).select(
        "*",
        F.when(~F.col("_unparsable") & (F.col("_fields") == 2),
               csv_fields.unquote(csv_fields.raw_field(line, 1))).alias("id"),
        F.when(~F.col("_unparsable") & (F.col("_fields") == 2),
               csv_fields.field(line, 2)).alias("text"),
    ).withColumn("subject_id", parse_long(F.col("id")))
    reason = (F.when(F.col("_unparsable"), F.lit("unparsable"))
              .when(F.col("_fields") != 2, F.lit("field_count"))
              .when(F.col("subject_id").isNull(), F.lit("bad_id")))
    return staged.withColumn("reason", reason).drop("_unparsable", "_fields")


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Lines that parse as exactly two fields: ``line_no, id, text``.

    The id is not checked as a number yet; empty text is NULL.
    """
    parsed = classify_entity_lines(lines)
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == "bad_id")).select(
        "line_no", "id", "text")


def parse_entity_corpus(lines: DataFrame) -> DataFrame:
    """Well-formed patient records with a numeric id: ``subject_id, text``.

    Repeated lines are kept; the same rows come out whichever columns are
    read, because a line's fate depends only on the line itself.
    """
    return classify_entity_lines(lines).where(F.col("reason").isNull()).select(
        "subject_id", "text")


def entity_corpus_quarantine(lines: DataFrame) -> DataFrame:
    """Every patient-corpus line the reader drops: ``line_no, line, reason``."""
    return classify_entity_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_no", "line", "reason")


def read_entity_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a patient corpus CSV file (or folder) as ``subject_id, text``."""
    return parse_entity_corpus(_lines_from_path(spark, path))


def classify_note_lines(lines: DataFrame) -> DataFrame:
    """Every note-corpus line with its parse: ``reason`` is NULL if kept.

    reason: ``blank`` (empty line), ``unparsable`` or ``bad_id`` (rowid not
    a signed 64-bit integer). Short and long records are tolerated: missing
    fields are NULL and fields after the third are ignored. Adds
    ``doc_id``, ``subject_id`` and ``text``.
    """
    line = F.col("line")
    staged = lines.select("*", csv_fields.is_unparsable(line).alias("_unparsable"))
    ok = ~F.col("_unparsable") & (line != "")
    staged = staged.select(
        "*",
        F.when(ok, parse_long(csv_fields.unquote(csv_fields.raw_field(line, 1)))).alias("doc_id"),
        F.when(ok, parse_long(csv_fields.unquote(csv_fields.raw_field(line, 2)))).alias(
            "subject_id"),
        F.when(ok, csv_fields.field(line, 3)).alias("text"),
    )
    reason = (F.when(line == "", F.lit("blank"))
              .when(F.col("_unparsable"), F.lit("unparsable"))
              .when(F.col("doc_id").isNull(), F.lit("bad_id")))
    return staged.withColumn("reason", reason).drop("_unparsable")


def parse_note_corpus(lines: DataFrame) -> DataFrame:
    """Note records with a numeric rowid: ``doc_id, subject_id, text``."""
    return classify_note_lines(lines).where(F.col("reason").isNull()).select(
        "doc_id", "subject_id", "text")


def parse_doc_ids(lines: DataFrame) -> DataFrame:
    """``line_no, doc_id`` of the note-corpus lines whose rowid is a number."""
    return classify_note_lines(lines).where(F.col("reason").isNull()).select(
        "line_no", "doc_id")


def note_corpus_quarantine(lines: DataFrame) -> DataFrame:
    """Every note-corpus line the reader drops: ``line_no, line, reason``."""
    return classify_note_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_no", "line", "reason")


def read_note_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a note corpus CSV file (or folder) as ``doc_id, subject_id, text``."""
    return parse_note_corpus(_lines_from_path(spark, path))
