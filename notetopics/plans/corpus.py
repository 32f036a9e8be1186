"""Shared building blocks of the jobs: notes, stop words and the bag of words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import MIN_TOKEN_LENGTH, clean_tokens
from ..operators import vectors, vocabulary
from ..session import as_column, checkpoint_partitioned
from ..sources.notes import distinct_notes
from ..sources.stopwords import collect_stopwords, parse_stopword_lines
from ..sources.tables import read_table

# Table names inside a data folder.
NOTES = "noteevents"
STOPWORDS = "stopword_lines"
NOTE_EXPORTS = "note_exports"
NOTE_CORPUS_LINES = "note_corpus_lines"
ENTITY_CORPUS_LINES = "entity_corpus_lines"

# DuckDB CTE splitting CSV lines of table ``{table}`` (``line_no, line``) into
# fields, for SQL that states what the corpus readers return. A field is
# quoted ("" inside for a quote, nothing after the closing quote), unquoted
# (not starting with a quote; later quotes are literal) or empty. A line is
# well formed when it is a comma-separated sequence of such fields.
CSV_LINE_FIELDS_CTE = r"""
parsed AS (
  SELECT line_no, line,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*')
           AS well_formed,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1) AS raw_fields
  FROM {table}),
fields AS (
  SELECT line_no, line, well_formed,
         list_transform(raw_fields, lambda f: CASE
           WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
           ELSE f END) AS fields
  FROM parsed),
records AS (
  SELECT line_no, fields,
         CASE WHEN regexp_full_match(fields[1], '[ \t]*[+-]?[0-9]+[ \t]*')
              THEN TRY_CAST(trim(fields[1], ' \t') AS BIGINT) END AS id
  FROM fields WHERE well_formed)
"""


def stopword_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The lower-cased, distinct stop words of the folder's stop-word file."""
    return collect_stopwords(parse_stopword_lines(read_table(spark, data_dir, STOPWORDS)))


def notes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct notes (one row per ``row_id``) with the given columns."""
    raw = read_table(spark, data_dir, NOTES)
    cols = list(dict.fromkeys(["row_id", *columns])) if columns else raw.columns
    return distinct_notes(raw.select(*cols))


@dataclass
class BagOfWords:
    """Cleaned tokens per document, term counts and the capped vocabulary."""

    tokens: DataFrame
    frequencies: DataFrame
    vocab: DataFrame
    vocab_size: int

    def counts(self) -> DataFrame:
        """``doc_id, term_id, cnt`` over the vocabulary."""
        return vectors.count_vectors(self.tokens, self.vocab, size_hint=self.vocab_size)

    def grouped_counts(self, group_col: str) -> DataFrame:
        """Counts summed per ``group_col`` (for example a patient)."""
        return vectors.grouped_count_vectors(self.tokens, self.vocab, group_col,
                                             size_hint=self.vocab_size)


def bag_of_words(docs: DataFrame, stopwords: list[str], doc_col: str = "doc_id",
                 text_col: str = "text", keep: tuple[str, ...] = (),
                 size: int = vocabulary.VOCABULARY_SIZE,
                 min_len: int = MIN_TOKEN_LENGTH) -> BagOfWords:
    """Clean every document, count terms and cut the vocabulary.

    The tokens are checkpointed once (they feed both the vocabulary and the
    counts), keeping the documents' partitioning, so counting per document
    needs no further shuffle.
    """
    tokens = checkpoint_partitioned(docs.select(as_column(docs, doc_col, "doc_id"), *keep,
                                    clean_tokens(F.col(text_col), stopwords, min_len)
                                    .alias("tokens")))
    frequencies = vocabulary.term_frequencies(tokens)
    vocab = vocabulary.build_vocabulary(frequencies, size)
    return BagOfWords(tokens=tokens, frequencies=frequencies, vocab=vocab,
                      vocab_size=vocab.count())


def note_bag_of_words(spark: SparkSession, data_dir: str, *keep: str,
                      size: int = vocabulary.VOCABULARY_SIZE) -> BagOfWords:
    """The bag of words of the distinct notes; a document is a note."""
    docs = notes(spark, data_dir, "text", *keep).withColumnRenamed("row_id", "doc_id")
    return bag_of_words(docs, stopword_list(spark, data_dir), keep=keep, size=size)
