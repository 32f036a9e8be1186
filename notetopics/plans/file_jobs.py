"""Jobs over raw files: note exports and the stop-word file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import flatten_newlines
from ..session import checkpoint, fresh_dir
from ..sources import exports, sinks
from ..sources.exports import parse_note_exports, parse_raw_notes
from ..sources.stopwords import parse_stopword_lines
from ..sources.tables import read_table
from .corpus import NOTE_EXPORTS, STOPWORDS

# DuckDB SQL for the stop words: the first CSV field of each line (a quoted
# field loses its quotes and "" becomes "), lower-cased, without empties.
STOPWORDS_SQL = r"""
SELECT DISTINCT word FROM (
  SELECT lower(CASE
           WHEN regexp_matches(line, '^"((?:[^"]|"")*)"')
             THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
           WHEN line LIKE '"%' THEN substr(line, 2)
           ELSE split_part(line, ',', 1) END) AS word
  FROM stopword_lines)
WHERE word <> ''
"""


def export_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files, one row per file (``file_name, body``)."""
    return read_table(spark, data_dir, NOTE_EXPORTS).select("file_name", "body")


def raw_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, subject_id, text`` of every record of every export file."""
    return parse_raw_notes(export_bodies(spark, data_dir))


def typed_note_exports(spark: SparkSession, data_dir: str,
                       out_path: str | None = None) -> DataFrame:
    """Every export record as a typed notes table, written as Parquet."""
    path = out_path or fresh_dir(spark, "noteevents")
    sinks.write_rows(parse_note_exports(export_bodies(spark, data_dir)), path)
    return spark.read.parquet(path)


def quarantined_export_records(bodies: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write every export record that cannot be loaded to its own table, with the reason.

    ``bodies`` holds ``export_id, body``. Returns the written rows: ``export_id,
    record_no, record, reason`` (see :func:`..sources.exports.unloadable_records`).
    """
    path = out_path or fresh_dir(bodies.sparkSession, "export-quarantine")
    records = exports.body_records(bodies, name_col="export_id")
    sinks.write_rows(exports.unloadable_records(records).withColumnRenamed("file_name", "export_id"),
                     path)
    return bodies.sparkSession.read.parquet(path)


def exports_to_note_corpus(spark: SparkSession, data_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Flatten every export record and write the one-line-per-note corpus CSV.

    Returns the written rows (``row_id, subject_id, text``).
    """
    rows = checkpoint(raw_notes(spark, data_dir).select(
        "row_id", "subject_id", flatten_newlines("text").alias("text")))
    sinks.write_corpus(rows, out_path or fresh_dir(spark, "note-corpus"))
    return rows


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word``: the distinct lower-cased words of the stop-word file."""
    return parse_stopword_lines(read_table(spark, data_dir, STOPWORDS)).select(
        F.col("word"))
