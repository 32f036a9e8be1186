"""Jobs over the raw notes table: cleaning, counting and corpus export.

Every job takes the session and a data folder holding the tables as
``<name>.parquet`` and returns a DataFrame. Notes are always made distinct
by ``row_id`` first, since redelivered rows are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import vectors, vocabulary
from ..operators.consolidate import consolidate_notes
from ..session import checkpoint, fresh_dir
from ..sources import sinks
from ..sources.corpus_files import parse_note_corpus
from ..sources.notes import select_documents
from ..sources.notes import distinct_notes
from ..sources.tables import read_table
from .corpus import NOTES, note_bag_of_words, notes, stopword_list

# DuckDB SQL stating what some of these jobs return, over the tables
# registered as views under their names (used by the tests).
DISTINCT_NOTES_SQL = "SELECT DISTINCT * FROM noteevents"

NOTE_DOCUMENTS_SQL = "SELECT row_id AS doc_id, text FROM noteevents"

CORPUS_SIZE_SQL = "SELECT count(DISTINCT row_id) AS n_docs FROM noteevents"

FLATTENED_NOTES_SQL = r"""
SELECT DISTINCT row_id, regexp_replace(text, '[\r\n]+', ' ', 'g') AS text
FROM noteevents
"""

NOTE_CORPUS_ROWS_SQL = r"""
SELECT DISTINCT row_id, subject_id, regexp_replace(text, '[\r\n]+', ' ', 'g') AS text
FROM noteevents
"""

NOTE_CORPUS_ROUND_TRIP_SQL = r"""
SELECT DISTINCT row_id, subject_id,
       nullif(regexp_replace(text, '[\r\n]+', ' ', 'g'), '') AS text
FROM noteevents
"""

CONSOLIDATED_NOTES_SQL = r"""
WITH d AS (SELECT DISTINCT row_id, subject_id, chartdate, charttime, text FROM noteevents)
SELECT subject_id, count(*) AS n_notes,
       string_agg(regexp_replace(text, '[\r\n]+', ' ', 'g'), ' '
                  ORDER BY chartdate, charttime NULLS FIRST, row_id) AS text
FROM d
GROUP BY subject_id
"""

NOTEEVENTS_PROFILE_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM noteevents)
SELECT (SELECT count(*) FROM noteevents) AS n_rows,
       (SELECT count(*) FROM d) AS n_notes,
       (SELECT count(*) FROM noteevents) - (SELECT count(*) FROM d) AS n_redelivered,
       (SELECT count(DISTINCT subject_id) FROM noteevents) AS n_patients,
       (SELECT count(*) FROM d WHERE text IS NULL) AS n_null_text,
       (SELECT count(*) FROM d WHERE text IS NOT NULL
                                 AND regexp_full_match(text, '[ \t\r\n]*')) AS n_blank_text,
       (SELECT count(*) FROM d WHERE iserror = '1') AS n_error_flag,
       (SELECT count(*) FROM d WHERE charttime IS NOT NULL AND storetime IS NOT NULL
                                 AND storetime > charttime + INTERVAL 24 HOUR) AS n_late
"""


# The cleaning steps in DuckDB SQL. Spark lower-cases with full Unicode
# rules, which DuckDB's lower() lacks in two places: a dotted capital I
# becomes i and a combining dot above, and a capital sigma that ends a word
# after a letter becomes the final sigma. Both are spelled out before
# lower(). Stop words are the first CSV field of each line, lower-cased.
NOTE_CLEANING_CTES = r"""
notes AS (SELECT DISTINCT row_id, text FROM noteevents),
tokens AS (
  SELECT row_id,
         coalesce(regexp_extract_all(
                    lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                                         '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')),
                    '\p{L}+'), []::VARCHAR[]) AS all_tokens
  FROM notes),
stopwords AS (
  SELECT DISTINCT lower(CASE
           WHEN regexp_matches(line, '^"((?:[^"]|"")*)"')
             THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
           WHEN line LIKE '"%' THEN substr(line, 2)
           ELSE split_part(line, ',', 1) END) AS word
  FROM stopword_lines),
stopword_list AS (SELECT coalesce(list(word), []::VARCHAR[]) AS words
                  FROM stopwords WHERE word <> ''),
cleaned AS (
  SELECT row_id, all_tokens,
         list_filter(all_tokens, lambda t: length(t) >= 5) AS long_tokens,
         list_filter(all_tokens, lambda t: NOT list_contains(words, t)) AS kept_tokens,
         list_filter(all_tokens, lambda t: length(t) >= 5
                                           AND NOT list_contains(words, t)) AS tokens
  FROM tokens CROSS JOIN stopword_list),
occurrences AS (
  SELECT row_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) - 1 AS pos
  FROM cleaned),
frequencies AS (SELECT term, count(*) AS term_count FROM occurrences GROUP BY term),
vocabulary AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id,
           term, term_count
    FROM frequencies)
  WHERE term_id < 10000),
counts AS (
  SELECT o.row_id AS doc_id, v.term_id, count(*) AS cnt
  FROM occurrences o JOIN vocabulary v USING (term)
  GROUP BY o.row_id, v.term_id)
"""

TOKENS_SQL = "WITH" + NOTE_CLEANING_CTES + "SELECT row_id, all_tokens AS tokens FROM cleaned"

LONG_TOKENS_SQL = "WITH" + NOTE_CLEANING_CTES + "SELECT row_id, long_tokens AS tokens FROM cleaned"

TOKENS_WITHOUT_STOPWORDS_SQL = ("WITH" + NOTE_CLEANING_CTES
                                + "SELECT row_id, kept_tokens AS tokens FROM cleaned")

CLEAN_TOKENS_SQL = "WITH" + NOTE_CLEANING_CTES + "SELECT row_id, tokens FROM cleaned"

STOPWORD_HITS_SQL = "WITH" + NOTE_CLEANING_CTES + r"""
SELECT s.word, count(*) AS hits
FROM (SELECT unnest(long_tokens) AS word FROM cleaned) c
JOIN stopwords s USING (word)
GROUP BY s.word
"""

TERM_FREQUENCIES_SQL = "WITH" + NOTE_CLEANING_CTES + "SELECT term, term_count FROM frequencies"

VOCABULARY_SQL = "WITH" + NOTE_CLEANING_CTES + "SELECT term_id, term, term_count FROM vocabulary"

VOCABULARY_CUTOFF_TIES_SQL = "WITH" + NOTE_CLEANING_CTES + r"""
SELECT f.term, f.term_count, v.term IS NOT NULL AS in_vocabulary
FROM frequencies f LEFT JOIN vocabulary v USING (term)
WHERE (SELECT count(*) FROM frequencies) > (SELECT count(*) FROM vocabulary)
  AND f.term_count = (SELECT term_count FROM vocabulary ORDER BY term_id DESC LIMIT 1)
"""

TERM_IDS_SQL = "WITH" + NOTE_CLEANING_CTES + r"""
SELECT o.row_id AS doc_id, CAST(o.pos AS INTEGER) AS pos, v.term_id
FROM occurrences o JOIN vocabulary v USING (term)
"""

COUNT_VECTORS_SQL = "WITH" + NOTE_CLEANING_CTES + "SELECT doc_id, term_id, cnt FROM counts"

DECODED_COUNTS_SQL = "WITH" + NOTE_CLEANING_CTES + r"""
SELECT c.doc_id, v.term, c.cnt FROM counts c JOIN vocabulary v USING (term_id)
"""

SPARSE_VECTORS_SQL = "WITH" + NOTE_CLEANING_CTES + r"""
SELECT n.row_id AS doc_id, CAST((SELECT count(*) FROM vocabulary) AS INTEGER) AS size,
       coalesce(list(c.term_id ORDER BY c.term_id) FILTER (WHERE c.term_id IS NOT NULL),
                []::INTEGER[]) AS indices,
       coalesce(list(CAST(c.cnt AS DOUBLE) ORDER BY c.term_id)
                  FILTER (WHERE c.term_id IS NOT NULL), []::DOUBLE[]) AS "values"
FROM notes n LEFT JOIN counts c ON c.doc_id = n.row_id
GROUP BY n.row_id
"""

PATIENT_COUNT_VECTORS_SQL = "WITH" + NOTE_CLEANING_CTES + r"""
SELECT n.subject_id AS doc_id, c.term_id, CAST(sum(c.cnt) AS BIGINT) AS cnt
FROM counts c JOIN (SELECT DISTINCT row_id, subject_id FROM noteevents) n ON n.row_id = c.doc_id
GROUP BY n.subject_id, c.term_id
"""

_NOTE_LENGTHS_CTE = r""",
lengths AS (
  SELECT c.row_id, CAST(len(c.tokens) AS BIGINT) AS n_tokens,
         CAST(coalesce(sum(k.cnt), 0) AS BIGINT) AS n_vocab_tokens,
         n.text IS NULL AS null_text
  FROM cleaned c JOIN notes n USING (row_id)
  LEFT JOIN counts k ON k.doc_id = c.row_id
  GROUP BY c.row_id, c.tokens, n.text)
"""

TOKEN_LENGTHS_SQL = ("WITH" + NOTE_CLEANING_CTES + _NOTE_LENGTHS_CTE
                     + "SELECT row_id, n_tokens, n_vocab_tokens FROM lengths")

NOTES_WITHOUT_TERMS_SQL = "WITH" + NOTE_CLEANING_CTES + _NOTE_LENGTHS_CTE + r"""
SELECT row_id,
       CASE WHEN null_text THEN 'null_text'
            WHEN n_tokens = 0 THEN 'no_tokens'
            ELSE 'out_of_vocabulary' END AS reason
FROM lengths WHERE n_vocab_tokens = 0
"""

# Terms listed per note category in the category vocabulary.
TERMS_PER_CATEGORY = 20

CATEGORY_VOCABULARY_SQL = "WITH" + NOTE_CLEANING_CTES + r""",
categories AS (
  SELECT DISTINCT row_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category
  FROM noteevents),
pairs AS (
  SELECT c.category, o.term, count(*) AS term_count
  FROM occurrences o JOIN categories c USING (row_id)
  GROUP BY c.category, o.term),
ranked AS (
  SELECT category, term, term_count,
         sum(term_count) OVER (PARTITION BY term) AS corpus_count,
         row_number() OVER (PARTITION BY category ORDER BY term_count DESC, term) AS rank
  FROM pairs)
SELECT category, CAST(rank AS INTEGER) AS rank, term, term_count,
       CAST(corpus_count AS BIGINT) AS corpus_count, term_count / corpus_count AS share
FROM ranked WHERE rank <= """ + str(TERMS_PER_CATEGORY) + "\n"

CORPUS_STATISTICS_SQL = "WITH" + NOTE_CLEANING_CTES + _NOTE_LENGTHS_CTE + r"""
SELECT count(*) AS n_docs,
       CAST(count(*) FILTER (WHERE null_text) AS BIGINT) AS n_null_text,
       CAST(sum(n_tokens) AS BIGINT) AS n_tokens,
       (SELECT count(*) FROM frequencies) AS n_terms,
       (SELECT count(*) FROM vocabulary) AS vocab_size,
       CAST(sum(n_vocab_tokens) AS BIGINT) AS n_vocab_tokens,
       CAST(count(*) FILTER (WHERE n_vocab_tokens = 0) AS BIGINT) AS n_docs_without_terms
FROM lengths
"""


def distinct_note_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note once, with all of its columns unchanged."""
    return notes(spark, data_dir)


def note_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text`` of every row of the notes table, repeats included."""
    return select_documents(read_table(spark, data_dir, NOTES), "row_id", "text")


def note_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_docs``: distinct notes, including those without any term."""
    return read_table(spark, data_dir, NOTES).agg(
        F.countDistinct("row_id").cast("long").alias("n_docs"))


def flattened_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, text`` with each run of CR/LF replaced by one space."""
    return notes(spark, data_dir, "text").select("row_id", T.flatten_newlines("text")
                                                 .alias("text"))


def note_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, tokens``: lower-case runs of letters, in order with repeats."""
    return notes(spark, data_dir, "text").select("row_id", T.tokenize("text").alias("tokens"))


def long_note_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, tokens`` keeping tokens of five or more code points."""
    return notes(spark, data_dir, "text").select(
        "row_id", T.filter_short_tokens(T.tokenize("text")).alias("tokens"))


def note_tokens_without_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, tokens`` of every note minus stop words (no length filter)."""
    words = stopword_list(spark, data_dir)
    return notes(spark, data_dir, "text").select(
        "row_id", T.remove_stopwords(T.tokenize("text"), words).alias("tokens"))


def clean_note_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, tokens``: the full cleaning the topic jobs apply to each note."""
    words = stopword_list(spark, data_dir)
    return notes(spark, data_dir, "text").select(
        "row_id", T.clean_tokens("text", words).alias("tokens"))


def stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, hits``: long-token occurrences each stop word removes.

    The stop words are a small list, broadcast to the token scan.
    """
    words = stopword_list(spark, data_dir)
    candidates = notes(spark, data_dir, "text").select(
        F.explode(T.filter_short_tokens(T.tokenize("text"))).alias("word"))
    hits = candidates.where(F.col("word").isin(words)) if words else candidates.limit(0)
    return hits.groupBy("word").agg(F.count(F.lit(1)).alias("hits"))


def note_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, term_count`` over the cleaned tokens of all distinct notes."""
    words = stopword_list(spark, data_dir)
    tokens = notes(spark, data_dir, "text").select(T.clean_tokens("text", words)
                                                   .alias("tokens"))
    return vocabulary.term_frequencies(tokens)


def note_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_id, term, term_count``: the 10,000 most frequent cleaned terms."""
    return vocabulary.build_vocabulary(note_term_frequencies(spark, data_dir))


def note_vocabulary_cutoff_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms tied at the vocabulary cut, and whether each one was kept."""
    bow = note_bag_of_words(spark, data_dir)
    return vocabulary.vocabulary_cutoff_ties(bow.frequencies, bow.vocab)


def note_term_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, pos, term_id`` for every vocabulary token of every note."""
    bow = note_bag_of_words(spark, data_dir)
    return vectors.encode_terms(bow.tokens, bow.vocab, size_hint=bow.vocab_size)


def note_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, term_id, cnt``: raw term counts per note, long form."""
    return note_bag_of_words(spark, data_dir).counts()


def note_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, indices, values``: one sparse count vector per note."""
    bow = note_bag_of_words(spark, data_dir)
    return vectors.sparse_vectors(bow.tokens, bow.counts(), bow.vocab_size)


def note_decoded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, term, cnt``: the note counts with term ids mapped back to words."""
    bow = note_bag_of_words(spark, data_dir)
    return vectors.decode_terms(bow.counts(), bow.vocab, size_hint=bow.vocab_size)


def note_token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, n_tokens, n_vocab_tokens`` for every note."""
    bow = note_bag_of_words(spark, data_dir)
    out = vectors.document_token_lengths(bow.tokens, bow.counts())
    return out.withColumnRenamed("doc_id", "row_id")


def _null_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` of every distinct note and whether its text is null; no text is shuffled."""
    return distinct_notes(read_table(spark, data_dir, NOTES).select(
        "row_id", F.col("text").isNull().alias("_null"))).withColumnRenamed("row_id", "doc_id")


def notes_without_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, reason`` for notes that take no part in the topic model."""
    bow = note_bag_of_words(spark, data_dir)
    raw = _null_flags(spark, data_dir)
    lengths = vectors.document_token_lengths(bow.tokens, bow.counts())
    joined = raw.join(lengths, "doc_id", "inner").where(F.col("n_vocab_tokens") == 0)
    reason = (F.when(F.col("_null"), F.lit("null_text"))
              .when(F.col("n_tokens") == 0, F.lit("no_tokens"))
              .otherwise(F.lit("out_of_vocabulary")))
    return joined.select(F.col("doc_id").alias("row_id"), reason.alias("reason"))


def note_corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the note corpus for sizing the topic job."""
    bow = note_bag_of_words(spark, data_dir)
    raw = _null_flags(spark, data_dir)
    lengths = vectors.document_token_lengths(bow.tokens, bow.counts())
    per_doc = raw.join(lengths, "doc_id", "inner").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.col("_null").cast("long")).alias("n_null_text"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_vocab_tokens").alias("n_vocab_tokens"),
        F.sum((F.col("n_vocab_tokens") == 0).cast("long")).alias("n_docs_without_terms"))
    terms = bow.frequencies.agg(F.count(F.lit(1)).alias("n_terms"))
    return per_doc.crossJoin(terms).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("n_docs", "n_null_text", "n_tokens", "n_terms")],
        F.lit(bow.vocab_size).cast("long").alias("vocab_size"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("n_vocab_tokens", "n_docs_without_terms")])


def category_vocabulary(spark: SparkSession, data_dir: str,
                        n: int = TERMS_PER_CATEGORY) -> DataFrame:
    """The most frequent cleaned terms of each note category, with their share.

    ``category, rank, term, term_count, corpus_count, share``: categories are
    trimmed and lower-cased, terms are cleaned as for the shared vocabulary,
    and ``share`` is the category's part of the term's count over all notes.
    It shows terms a single category dominates before they enter the shared
    vocabulary and so the topics.
    """
    words = stopword_list(spark, data_dir)
    tokens = notes(spark, data_dir, "text", "category").select(
        F.lower(F.regexp_replace("category", r"^\s+|\s+$", "")).alias("category"),
        T.clean_tokens("text", words).alias("tokens"))
    return vocabulary.group_top_terms(tokens, "category", n).withColumnRenamed(
        "group", "category")


def approx_note_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_terms_est``: a one-pass estimate of the distinct cleaned terms.

    Redelivered notes add no terms, so the table is read as it is.
    """
    words = stopword_list(spark, data_dir)
    tokens = read_table(spark, data_dir, NOTES).select(T.clean_tokens("text", words)
                                                       .alias("tokens"))
    return vocabulary.approx_distinct_terms(tokens)


def approx_note_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, est_count`` of the frequent cleaned terms, from one pass."""
    words = stopword_list(spark, data_dir)
    tokens = notes(spark, data_dir, "text").select(T.clean_tokens("text", words)
                                                   .alias("tokens"))
    return vocabulary.approx_term_frequencies(tokens)


def patient_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, term_id, cnt`` per patient: note counts summed by subject_id."""
    bow = note_bag_of_words(spark, data_dir, "subject_id")
    return bow.grouped_counts("subject_id")


def consolidated_patient_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``subject_id, n_notes, text``: each patient's notes joined in chart order."""
    return consolidate_notes(notes(spark, data_dir, "subject_id", "chartdate", "charttime",
                                   "text"))


def prepare_entity_corpus(spark: SparkSession, data_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Export one flattened text per patient as header-less ``subject_id,text`` CSV.

    Returns the exported rows; the file goes to ``out_path`` (a fresh folder
    under the checkpoint directory by default).
    """
    docs = checkpoint(consolidated_patient_notes(spark, data_dir).select("subject_id", "text"))
    sinks.write_corpus(docs, out_path or fresh_dir(spark, "entity-corpus"))
    return docs


def note_corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, subject_id, text`` of every distinct note, text flattened."""
    return notes(spark, data_dir, "subject_id", "text").select(
        "row_id", "subject_id", T.flatten_newlines("text").alias("text"))


def prepare_note_corpus(spark: SparkSession, data_dir: str,
                        out_path: str | None = None) -> DataFrame:
    """Export every note as one header-less ``rowid,subjid,text`` CSV line."""
    rows = checkpoint(note_corpus_rows(spark, data_dir))
    sinks.write_corpus(rows, out_path or fresh_dir(spark, "note-corpus"))
    return rows


def note_corpus_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the note corpus as CSV and read it back with the corpus reader."""
    path = fresh_dir(spark, "note-corpus")
    sinks.write_corpus(note_corpus_rows(spark, data_dir), path)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_note_corpus(lines).select(F.col("doc_id").alias("row_id"), "subject_id",
                                           "text")


def noteevents_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality profile of the raw notes."""
    raw = read_table(spark, data_dir, NOTES)
    totals = raw.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.countDistinct("subject_id").alias("n_patients"))
    # what is asked of a text is decided before the shuffle that removes redelivered notes
    distinct = distinct_notes(raw.select(
        "row_id", "iserror", "charttime", "storetime", F.col("text").isNull().alias("_null"),
        F.col("text").rlike(r"^[ \t\r\n]*\z").alias("_blank")))
    late = (F.col("charttime").isNotNull() & F.col("storetime").isNotNull()
            & (F.col("storetime") > F.col("charttime") + F.expr("INTERVAL 24 HOURS")))
    per_note = distinct.agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.sum(F.col("_null").cast("long")).alias("n_null_text"),
        F.sum(F.col("_blank").cast("long")).alias("n_blank_text"),
        F.sum((F.col("iserror") == "1").cast("long")).alias("n_error_flag"),
        F.sum(late.cast("long")).alias("n_late"))
    out = totals.crossJoin(per_note)
    return out.select(
        F.col("n_rows").cast("long"), F.col("n_notes").cast("long"),
        (F.col("n_rows") - F.col("n_notes")).cast("long").alias("n_redelivered"),
        F.col("n_patients").cast("long"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_null_text", "n_blank_text", "n_error_flag", "n_late")])
