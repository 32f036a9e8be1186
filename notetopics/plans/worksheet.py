"""The note-level job: one document per note of the note corpus file, online LDA.

Input is the one-note-per-line corpus ``rowid,subjid,text``. Every kept line
is a document (repeated lines included); the model is Spark ML's online
variational LDA with k = 3, 10 iterations, priors 1/k, learning offset
1024, decay 0.51 and mini-batches sized for about two passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import online, topics
from ..operators.report import CONSOLE_RULE_WIDTH, format_topic_report
from ..session import fresh_dir
from ..sources import sinks
from ..sources.corpus_files import classify_note_lines, note_corpus_quarantine, parse_doc_ids
from ..sources.tables import read_table
from .corpus import (CSV_LINE_FIELDS_CTE, NOTE_CORPUS_LINES, BagOfWords, bag_of_words,
                     stopword_list)
from .em_jobs import SEED, TERMS_PER_TOPIC, TOPICS, UPDATES


def note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The note corpus file's lines (``line_no, line``)."""
    return read_table(spark, data_dir, NOTE_CORPUS_LINES)


# DuckDB SQL for the note corpus readers: fields by position, missing ones
# NULL, extra ones ignored; a line is kept when its first field is a number.
_NOTE_RECORDS = "WITH" + CSV_LINE_FIELDS_CTE.format(table=NOTE_CORPUS_LINES)

NOTE_CORPUS_RECORDS_SQL = _NOTE_RECORDS + r"""
SELECT id AS doc_id,
       CASE WHEN regexp_full_match(fields[2], '[ \t]*[+-]?[0-9]+[ \t]*')
            THEN TRY_CAST(trim(fields[2], ' \t') AS BIGINT) END AS subject_id,
       nullif(fields[3], '') AS text
FROM records WHERE id IS NOT NULL
"""

NOTE_LINE_IDS_SQL = _NOTE_RECORDS + "SELECT line_no, id AS doc_id FROM records WHERE id IS NOT NULL"

NOTE_QUARANTINE_SQL = _NOTE_RECORDS + r"""
SELECT line_no, line, reason FROM (
  SELECT f.line_no, f.line,
         CASE WHEN f.line = '' THEN 'blank'
              WHEN NOT f.well_formed THEN 'unparsable'
              WHEN r.id IS NULL THEN 'bad_id' END AS reason
  FROM fields f LEFT JOIN records r USING (line_no))
WHERE reason IS NOT NULL
"""

NOTE_MINI_BATCH_FRACTION_SQL = _NOTE_RECORDS + r"""
SELECT n_docs, 10 AS max_iter, least(1.0, 2.0 / 10 + 1.0 / n_docs) AS fraction
FROM (SELECT count(*) AS n_docs FROM records WHERE id IS NOT NULL)
"""

def note_corpus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, subject_id, text`` of every kept note-corpus line."""
    parsed = classify_note_lines(note_lines(spark, data_dir))
    return parsed.where(F.col("reason").isNull()).select("doc_id", "subject_id", "text")


def note_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, doc_id`` of the note-corpus lines with a numeric rowid."""
    return parse_doc_ids(note_lines(spark, data_dir))


def note_quarantine(spark: SparkSession, data_dir: str, out_path: str | None = None
                    ) -> DataFrame:
    """Dropped note-corpus lines with their reason, written to their own table."""
    path = out_path or fresh_dir(spark, "note-quarantine")
    sinks.write_rows(note_corpus_quarantine(note_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def note_mini_batch_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_docs, max_iter, fraction`` of the online fit over the note corpus."""
    return online.mini_batch_fraction_table(note_corpus_records(spark, data_dir), UPDATES)


def worksheet_bag_of_words(spark: SparkSession, data_dir: str) -> BagOfWords:
    """Bag of words of the note corpus; every kept line is a document."""
    parsed = classify_note_lines(note_lines(spark, data_dir)).where(F.col("reason").isNull())
    return bag_of_words(parsed.select("doc_id", "line_no", "text"),
                        stopword_list(spark, data_dir), keep=("line_no",))


def worksheet_model(spark: SparkSession, data_dir: str):
    """The fitted online model and its bag of words."""
    bow = worksheet_bag_of_words(spark, data_dir)
    vectors = online.vectorize(bow.tokens, bow.vocab)
    model = online.lda_online(vectors, k=TOPICS, max_iter=UPDATES, seed=SEED,
                              order_by=("doc_id", "line_no"))
    return model, bow


def online_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_id, topic, weight``: each online topic over the whole vocabulary."""
    model, bow = worksheet_model(spark, data_dir)
    return online.online_term_weights(spark, model, bow.vocab_size)


def online_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, rank, term_id, term, weight``: ten heaviest terms per online topic."""
    model, bow = worksheet_model(spark, data_dir)
    weights = online.online_term_weights(spark, model, bow.vocab_size)
    return topics.top_terms_per_topic(weights, bow.vocab, TERMS_PER_TOPIC)


def online_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, line`` of the console report of the online topics."""
    return format_topic_report(online_top_terms(spark, data_dir), TOPICS,
                               rule_width=CONSOLE_RULE_WIDTH, heading_space=False)


def note_topics_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """The note-level job: top terms per online topic, report written as text."""
    top = online_top_terms(spark, data_dir)
    report = format_topic_report(top, TOPICS, rule_width=CONSOLE_RULE_WIDTH,
                                 heading_space=False)
    sinks.write_topic_report(report, fresh_dir(spark, "online-topics"))
    return top
