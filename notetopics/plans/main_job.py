"""The main topic job: one document per patient, EM topic model, three outputs.

Input is the patient corpus file (``subject_id,text`` per line, as the
preparation step exports it). Malformed lines are dropped by the reader;
identical repeated records count once and different records of one
patient add their counts. The job writes, under one output root:

* ``topics``: the plain-text report of the top terms of every topic,
* ``topTopicsPerDoc``: every patient's topics by falling weight,
* ``topDocsPerTopic``: the patient with the largest share of each topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import online, topics
from ..operators.em import EMModel, lda_em
from ..session import fresh_dir, path_exists
from ..sources import sinks
from ..sources.corpus_files import (classify_entity_lines, drop_malformed,
                                    entity_corpus_quarantine, parse_entity_corpus)
from ..sources.stopwords import collect_stopwords, parse_stopword_lines
from ..sources.tables import read_table
from .corpus import (CSV_LINE_FIELDS_CTE, ENTITY_CORPUS_LINES, STOPWORDS, BagOfWords,
                     bag_of_words, stopword_list)
from .em_jobs import SEED, TERMS_PER_TOPIC, TOPICS, UPDATES, em_top_terms, \
    output_row_counts, write_model_outputs


def entity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient corpus file's lines (``line_no, line``)."""
    return read_table(spark, data_dir, ENTITY_CORPUS_LINES)


def entity_bag_of_words(lines: DataFrame, stopwords: list[str]) -> BagOfWords:
    """Bag of words of the patient corpus; a document is a ``subject_id``.

    Identical repeated records count once; the tokens of different records
    with one id are all counted for that id.
    """
    records = parse_entity_corpus(lines).dropDuplicates(["subject_id", "text"])
    return bag_of_words(records.withColumnRenamed("subject_id", "doc_id"), stopwords)


def fit_entity_model(lines: DataFrame, stopwords: list[str], k: int = TOPICS,
                     max_iter: int = UPDATES, seed: int = SEED) -> EMModel:
    """The EM model of the main job over the patient corpus."""
    bow = entity_bag_of_words(lines, stopwords)
    return lda_em(bow.counts(), bow.vocab, k=k, max_iter=max_iter, seed=seed,
                  vocab_size=bow.vocab_size)


@dataclass(frozen=True)
class JobArguments:
    """Checked arguments of the main job."""

    k: int
    max_iter: int
    root: str
    stopwords: str


def parse_job_arguments(args: list[str]) -> JobArguments:
    """Check the four arguments: topics, iterations, output root, stop-word file.

    Fails before any data is read when there are not exactly four, when k
    is not an integer of at least 2 or iterations not an integer of at least 1.
    """
    if len(args) != 4:
        raise ValueError("expected 4 arguments: <topics> <iterations> <output root> "
                         f"<stop-word file>, got {len(args)}")
    k_text, iter_text, root, stop_path = (str(a) for a in args)
    try:
        k, max_iter = int(k_text), int(iter_text)
    except ValueError as exc:
        raise ValueError("topics and iterations must be integers") from exc
    if k < 2:
        raise ValueError(f"topics must be at least 2, got {k}")
    if max_iter < 1:
        raise ValueError(f"iterations must be at least 1, got {max_iter}")
    if not root or not stop_path:
        raise ValueError("output root and stop-word file must not be empty")
    return JobArguments(k=k, max_iter=max_iter, root=root, stopwords=stop_path)


def read_stopword_source(spark: SparkSession, path: str) -> list[str]:
    """Stop words from a text file, or from a Parquet table of its lines."""
    if path.rstrip("/").endswith(".parquet"):
        lines = spark.read.parquet(path).select("line")
    else:
        lines = spark.read.text(path).withColumnRenamed("value", "line")
    return collect_stopwords(parse_stopword_lines(lines))


def run_topic_job(spark: SparkSession, args: list[str], corpus_lines: DataFrame,
                  overwrite: bool = False) -> DataFrame:
    """Run the main job with its four arguments over the patient corpus lines.

    Without ``overwrite`` an existing output folder fails the job before it
    reads data; with it, only the three output folders are replaced, after
    the fit. Returns ``output, rows`` read back from the written folders.
    """
    job = parse_job_arguments(args)
    root = job.root.rstrip("/")
    if not overwrite:
        existing = [n for n in sinks.OUTPUTS if path_exists(spark, f"{root}/{n}")]
        if existing:
            raise FileExistsError(f"outputs already exist under {root}: {existing}")
    stopwords = read_stopword_source(spark, job.stopwords)
    model = fit_entity_model(corpus_lines, stopwords, job.k, job.max_iter)
    write_model_outputs(model, root, overwrite=overwrite)
    return output_row_counts(spark, root)


def _run_into_fresh_root(spark: SparkSession, data_dir: str) -> str:
    root = fresh_dir(spark, "topic-job")
    stop_path = f"{data_dir.rstrip('/')}/{STOPWORDS}.parquet"
    run_topic_job(spark, [str(TOPICS), str(UPDATES), root, stop_path],
                  entity_lines(spark, data_dir))
    return root


def entity_topics_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job; return ``topic, rank, term_id, term, weight`` of its model.

    The three outputs are written under a fresh root as a side effect.
    """
    model = fit_entity_model(entity_lines(spark, data_dir), stopword_list(spark, data_dir))
    write_model_outputs(model, fresh_dir(spark, "topic-job"))
    return em_top_terms(model, TERMS_PER_TOPIC)


def entity_doc_topics_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job's topics-per-patient output, read back from its folder."""
    root = _run_into_fresh_root(spark, data_dir)
    return spark.read.parquet(f"{root}/{sinks.TOP_TOPICS_PER_DOC}")


def entity_top_docs_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job's top patient per topic, read back from its folder."""
    root = _run_into_fresh_root(spark, data_dir)
    return spark.read.parquet(f"{root}/{sinks.TOP_DOCS_PER_TOPIC}")


def entity_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job's report lines, read back from its one text file."""
    root = _run_into_fresh_root(spark, data_dir)
    return sinks.read_topic_report(spark, f"{root}/{sinks.TOPICS}")


def run_topic_job_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the entry point with k = 3 and 10 iterations; count what it wrote."""
    root = _run_into_fresh_root(spark, data_dir)
    return output_row_counts(spark, root)


def entity_topics_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with the online optimizer: top ten terms per topic."""
    bow = entity_bag_of_words(entity_lines(spark, data_dir), stopword_list(spark, data_dir))
    vectors = online.vectorize(online.merge_records(bow.tokens), bow.vocab)
    model = online.lda_online(vectors, k=TOPICS, max_iter=UPDATES, seed=SEED)
    weights = online.online_term_weights(spark, model, bow.vocab_size)
    return topics.top_terms_per_topic(weights, bow.vocab, TERMS_PER_TOPIC)


# DuckDB SQL for the patient corpus readers: two-field records, then a
# numeric id.
_ENTITY_RECORDS = "WITH" + CSV_LINE_FIELDS_CTE.format(table=ENTITY_CORPUS_LINES)

ENTITY_DROP_MALFORMED_SQL = _ENTITY_RECORDS + r"""
SELECT line_no, fields[1] AS id, nullif(fields[2], '') AS text
FROM records WHERE len(fields) = 2
"""

ENTITY_RECORDS_SQL = _ENTITY_RECORDS + r"""
SELECT id AS subject_id, nullif(fields[2], '') AS text
FROM records WHERE len(fields) = 2 AND id IS NOT NULL
"""

_ENTITY_LINE_REASONS = r""",
reasons AS (
  SELECT f.line_no, f.line,
         CASE WHEN NOT f.well_formed THEN 'unparsable'
              WHEN len(f.fields) <> 2 THEN 'field_count'
              WHEN r.id IS NULL THEN 'bad_id' END AS reason,
         r.id AS subject_id, nullif(f.fields[2], '') AS text
  FROM fields f LEFT JOIN records r USING (line_no))
"""

ENTITY_QUARANTINE_SQL = (_ENTITY_RECORDS + _ENTITY_LINE_REASONS
                         + "SELECT line_no, line, reason FROM reasons WHERE reason IS NOT NULL")

ENTITY_CORPUS_PROFILE_SQL = _ENTITY_RECORDS + _ENTITY_LINE_REASONS + r""",
kept AS (SELECT subject_id, text FROM reasons WHERE reason IS NULL)
SELECT (SELECT count(*) FROM reasons) AS n_lines,
       (SELECT count(*) FROM kept) AS n_kept,
       (SELECT count(*) FROM reasons WHERE reason = 'unparsable') AS n_unparsable,
       (SELECT count(*) FROM reasons WHERE reason = 'field_count') AS n_field_count,
       (SELECT count(*) FROM reasons WHERE reason = 'bad_id') AS n_bad_id,
       (SELECT count(DISTINCT subject_id) FROM kept) AS n_documents,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT)
          FROM (SELECT subject_id, text, count(*) AS n FROM kept GROUP BY subject_id, text))
         AS n_repeated,
       (SELECT count(*) FROM kept WHERE text IS NULL) AS n_null_text
"""

def entity_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, id, text`` of the patient-corpus lines with exactly two fields."""
    return drop_malformed(entity_lines(spark, data_dir))


def entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``subject_id, text`` of the well-formed patient-corpus records."""
    return parse_entity_corpus(entity_lines(spark, data_dir))


def entity_quarantine(spark: SparkSession, data_dir: str, out_path: str | None = None
                      ) -> DataFrame:
    """Dropped patient-corpus lines with their reason, written to their own table."""
    path = out_path or fresh_dir(spark, "entity-quarantine")
    sinks.write_rows(entity_corpus_quarantine(entity_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def entity_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row check of the patient corpus file: lines kept, dropped and why."""
    parsed = classify_entity_lines(entity_lines(spark, data_dir))
    kept = parsed.where(F.col("reason").isNull())
    counts = parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("reason").isNull().cast("long")).alias("n_kept"),
        *[F.sum((F.col("reason") == r).cast("long")).alias(f"n_{r}")
          for r in ("unparsable", "field_count", "bad_id")])
    docs = kept.agg(F.countDistinct("subject_id").alias("n_documents"),
                    F.sum(F.col("text").isNull().cast("long")).alias("n_null_text"))
    pairs = kept.groupBy("subject_id", "text").agg(F.count(F.lit(1)).alias("_n"))
    repeats = pairs.agg(F.sum(F.col("_n") - 1).alias("n_repeated"))
    out = counts.crossJoin(docs).crossJoin(repeats)
    cols = ["n_lines", "n_kept", "n_unparsable", "n_field_count", "n_bad_id", "n_documents",
            "n_repeated", "n_null_text"]
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
