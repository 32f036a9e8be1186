"""Jobs that fit the EM topic model over the notes and report from it.

A document is a distinct note (``doc_id = row_id``); counts are over the
10,000-term vocabulary; the model has k = 3 topics, 10 updates and seed 42
unless a job says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import topics
from ..operators.em import EMModel, EMState, lda_em, log_likelihood, prepare_counts, resume_em
from ..operators.report import format_topic_report
from ..session import checkpoint, fresh_dir, path_exists
from ..sources import sinks
from .corpus import BagOfWords, note_bag_of_words, notes
from .note_jobs import NOTE_CLEANING_CTES

# Settings of the main topic job.
TOPICS = 3
UPDATES = 10
SEED = 42
TERMS_PER_TOPIC = 10


def _em_sql_steps(k: int, max_iter: int, seed: int, counts: str = "counts") -> str:
    """DuckDB CTEs of an EM fit over the table ``counts``, one step per update.

    Topic cells are rows ``(id, t, n)``. Step 0 is the md5 start; step i
    applies the update to the sums of step i - 1. The last step's sums are
    ``nd``, ``nw`` and ``nt``.
    """
    alpha = f"(CAST(50 AS DOUBLE) / {k} + 1)"
    eta = "CAST(1.1 AS DOUBLE)"
    steps = [f"""
topics AS (SELECT CAST(range AS INTEGER) AS t FROM range({k})),
vocab_size AS (SELECT count(*) AS v FROM vocabulary),
u0 AS MATERIALIZED (
  SELECT c.doc_id, c.term_id, p.t, c.cnt,
         1 + CAST(('0x' || substr(md5('{seed}:' || c.doc_id || ':' || c.term_id || ':' || p.t),
                                  1, 8)) AS BIGINT) AS u
  FROM {counts} c CROSS JOIN topics p)"""]
    for i in range(max_iter + 1):
        if i > 0:
            steps.append(f"""
u{i} AS MATERIALIZED (
  SELECT c.doc_id, c.term_id, w.t, c.cnt,
         (w.n + {eta} - 1) * (d.n + {alpha} - 1) / (s.n + z.v * ({eta} - 1)) AS u
  FROM {counts} c
  JOIN nw{i - 1} w ON w.term_id = c.term_id
  JOIN nd{i - 1} d ON d.doc_id = c.doc_id AND d.t = w.t
  JOIN nt{i - 1} s ON s.t = w.t
  CROSS JOIN vocab_size z)""")
        steps.append(f"""
r{i} AS MATERIALIZED (
  SELECT doc_id, term_id, t, cnt * u / sum(u) OVER (PARTITION BY doc_id, term_id) AS c
  FROM u{i}),
nd{i} AS MATERIALIZED (SELECT doc_id, t, sum(c) AS n FROM r{i} GROUP BY doc_id, t),
nw{i} AS MATERIALIZED (SELECT term_id, t, sum(c) AS n FROM r{i} GROUP BY term_id, t),
nt{i} AS MATERIALIZED (SELECT t, sum(n) AS n FROM nw{i} GROUP BY t)""")
    steps.append(f"""
nd AS (SELECT * FROM nd{max_iter}),
nw AS (SELECT * FROM nw{max_iter}),
nt AS (SELECT * FROM nt{max_iter}),
term_weights AS (
  SELECT w.term_id, w.t AS topic, w.n / s.n AS weight FROM nw w JOIN nt s USING (t)),
doc_weights AS (
  SELECT doc_id, t AS topic, n / sum(n) OVER (PARTITION BY doc_id) AS weight FROM nd)
""")
    return "," + ",".join(steps)


# DuckDB SQL stating what the EM jobs return: the cleaning and counting of
# the note jobs, then the fit unrolled into one set of CTEs per update.
_EM_FIT = "WITH" + NOTE_CLEANING_CTES + _em_sql_steps(TOPICS, UPDATES, SEED)

EM_TERM_WEIGHTS_SQL = _EM_FIT + r"""
SELECT w.term_id, v.term, w.topic, w.weight FROM term_weights w JOIN vocabulary v USING (term_id)
"""

EM_ONE_UPDATE_SQL = ("WITH" + NOTE_CLEANING_CTES + _em_sql_steps(TOPICS, 1, SEED)
                     + "SELECT term_id, topic, weight FROM term_weights")

EM_DOCUMENT_TOPIC_WEIGHTS_SQL = _EM_FIT + "SELECT doc_id, topic, weight FROM doc_weights"

_TOP_TERMS = r""",
top_terms AS (
  SELECT * FROM (
    SELECT w.topic,
           CAST(row_number() OVER (PARTITION BY w.topic
                                   ORDER BY round(w.weight, 9) DESC, w.term_id) AS INTEGER)
             AS rank,
           w.term_id, v.term, w.weight, v.term_count
    FROM term_weights w JOIN vocabulary v USING (term_id))
  WHERE rank <= 10)
"""

TOP_TERMS_PER_TOPIC_EM_SQL = (_EM_FIT + _TOP_TERMS
                              + "SELECT topic, rank, term_id, term, weight FROM top_terms")

MANY_TOPICS_TOP_TERMS_SQL = ("WITH" + NOTE_CLEANING_CTES + _em_sql_steps(50, UPDATES, SEED)
                             + _TOP_TERMS
                             + "SELECT topic, rank, term_id, term, weight FROM top_terms")

TOPIC_TERMS_WITH_CORPUS_COUNTS_SQL = _EM_FIT + _TOP_TERMS + r"""
SELECT topic, rank, term, weight, term_count,
       term_count / (SELECT sum(term_count) FROM vocabulary) AS share
FROM top_terms
"""

CATEGORY_TOPIC_PROFILE_SQL = _EM_FIT + r"""
SELECT lower(regexp_replace(n.category, '^\s+|\s+$', '', 'g')) AS category, w.topic,
       count(*) AS n_docs, avg(w.weight) AS mean_weight
FROM doc_weights w JOIN (SELECT DISTINCT row_id, category FROM noteevents) n
  ON n.row_id = w.doc_id
GROUP BY 1, 2
"""

_TOP_TOPICS = r""",
top_topics AS (
  SELECT doc_id,
         CAST(row_number() OVER (PARTITION BY doc_id
                                 ORDER BY round(weight, 9) DESC, topic) AS INTEGER) AS rank,
         topic, weight
  FROM doc_weights)
"""

TOP_TOPICS_PER_DOCUMENT_SQL = (_EM_FIT + _TOP_TOPICS
                               + "SELECT doc_id, rank, topic, weight FROM top_topics")

TOP_DOCUMENTS_PER_TOPIC_SQL = _EM_FIT + r"""
SELECT topic, rank, doc_id, weight FROM (
  SELECT topic,
         CAST(row_number() OVER (PARTITION BY topic
                                 ORDER BY round(weight, 9) DESC, doc_id) AS INTEGER) AS rank,
         doc_id, weight
  FROM doc_weights)
WHERE rank <= 1
"""

DOMINANT_TOPIC_SIZES_SQL = _EM_FIT + _TOP_TOPICS + r"""
SELECT p.t AS topic, count(l.doc_id) AS n_docs
FROM topics p LEFT JOIN (SELECT * FROM top_topics WHERE rank = 1) l ON l.topic = p.t
GROUP BY p.t
"""

TOPIC_TOKEN_SHARES_SQL = _EM_FIT + r"""
SELECT t AS topic, n AS tokens, n / sum(n) OVER () AS share FROM nt
"""

# The same fit with patients as documents: note counts summed per patient.
_PATIENT_COUNTS = r""",
patient_counts AS (
  SELECT n.subject_id AS doc_id, c.term_id, sum(c.cnt) AS cnt
  FROM counts c JOIN (SELECT DISTINCT row_id, subject_id FROM noteevents) n
    ON n.row_id = c.doc_id
  GROUP BY n.subject_id, c.term_id)
"""

NOTES_TO_PATIENT_TOPICS_SQL = ("WITH" + NOTE_CLEANING_CTES + _PATIENT_COUNTS
                               + _em_sql_steps(TOPICS, UPDATES, SEED, counts="patient_counts")
                               + _TOP_TOPICS
                               + "SELECT doc_id, rank, topic, weight FROM top_topics")

PATIENT_TOPIC_DRIFT_SQL = _EM_FIT + r"""
SELECT subject_id, chart_year, topic, n_docs, mean_weight,
       mean_weight - lag(mean_weight) OVER (PARTITION BY subject_id, topic
                                            ORDER BY chart_year) AS change
FROM (
  SELECT n.subject_id, CAST(year(n.chartdate) AS INTEGER) AS chart_year, w.topic,
         count(*) AS n_docs, avg(w.weight) AS mean_weight
  FROM doc_weights w
  JOIN (SELECT DISTINCT row_id, subject_id, chartdate FROM noteevents) n ON n.row_id = w.doc_id
  GROUP BY 1, 2, 3)
"""


def _log_likelihood_sql(k: int, max_iter: int) -> str:
    """The corpus log-likelihood per token after every step of the unrolled fit."""
    alpha = f"(CAST(50 AS DOUBLE) / {k} + 1)"
    eta = "CAST(1.1 AS DOUBLE)"
    parts = []
    for i in range(max_iter + 1):
        parts.append(f"""
SELECT {i} AS "update", CAST(sum(cnt) AS BIGINT) AS n_tokens,
       sum(cnt * ln(p)) / sum(cnt) AS log_likelihood_per_token
FROM (
  SELECT c.doc_id, c.term_id, c.cnt,
         sum((w.n + {eta} - 1) / (s.n + z.v * ({eta} - 1))
             * (d.n + {alpha} - 1) / (dt.n + {k} * ({alpha} - 1))) AS p
  FROM counts c
  JOIN nw{i} w ON w.term_id = c.term_id
  JOIN nd{i} d ON d.doc_id = c.doc_id AND d.t = w.t
  JOIN nt{i} s ON s.t = w.t
  JOIN (SELECT doc_id, sum(n) AS n FROM nd{i} GROUP BY doc_id) dt ON dt.doc_id = c.doc_id
  CROSS JOIN vocab_size z
  GROUP BY c.doc_id, c.term_id, c.cnt)""")
    return ("SELECT \"update\", n_tokens, log_likelihood_per_token,\n"
            "       exp(-log_likelihood_per_token) AS perplexity\nFROM ("
            + "\nUNION ALL".join(parts) + ")\n")


EM_LOG_LIKELIHOOD_SQL = _EM_FIT + _log_likelihood_sql(TOPICS, UPDATES)


def note_em_model(spark: SparkSession, data_dir: str, k: int = TOPICS,
                  max_iter: int = UPDATES, seed: int = SEED,
                  **fit_options) -> tuple[EMModel, BagOfWords]:
    """Fit the EM model over the distinct notes."""
    bow = note_bag_of_words(spark, data_dir)
    model = lda_em(bow.counts(), bow.vocab, k=k, max_iter=max_iter, seed=seed,
                   vocab_size=bow.vocab_size, **fit_options)
    return model, bow


def em_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_id, term, topic, weight`` of every vocabulary term in every topic."""
    model, bow = note_em_model(spark, data_dir)
    return model.term_weights().join(F.broadcast(bow.vocab.select("term_id", "term")),
                                     "term_id").select("term_id", "term", "topic", "weight")


def em_one_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_id, topic, weight`` after exactly one update from the md5 start."""
    model, _ = note_em_model(spark, data_dir, max_iter=1)
    return model.term_weights()


def em_document_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, topic, weight``: every note's full topic mixture."""
    model, _ = note_em_model(spark, data_dir)
    return model.doc_weights()


def em_top_terms(model: EMModel, n: int = TERMS_PER_TOPIC) -> DataFrame:
    """The n heaviest terms of each topic of a fitted model."""
    return topics.top_terms_per_topic(model.term_weights(), model.vocab, n)


def top_terms_per_topic_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, rank, term_id, term, weight``: ten heaviest terms per topic."""
    model, _ = note_em_model(spark, data_dir)
    return em_top_terms(model)


def many_topics_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten top terms of each of 50 topics (α = 50/k + 1 = 2, η = 1.1)."""
    model, _ = note_em_model(spark, data_dir, k=50)
    return em_top_terms(model)


def top_topics_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, rank, topic, weight``: each note's k topics by falling weight."""
    model, _ = note_em_model(spark, data_dir)
    return topics.top_topics_from_state(model.docs, model.params.k)


def top_documents_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, rank, doc_id, weight``: the note with the largest share of each topic."""
    model, _ = note_em_model(spark, data_dir)
    return topics.top_documents_per_topic(model.doc_weights(), 1)


def dominant_topic_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, n_docs``: how many notes each topic leads."""
    model, _ = note_em_model(spark, data_dir)
    return topics.dominant_topic_sizes(
        topics.top_topics_from_state(model.docs, model.params.k), model.params.k)


def em_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, line`` of the main job's plain-text report for the note model."""
    model, _ = note_em_model(spark, data_dir)
    return format_topic_report(em_top_terms(model), model.params.k)


def category_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean EM topic mixture of the notes of each (normalized) note category."""
    model, _ = note_em_model(spark, data_dir)
    categories = notes(spark, data_dir, "category").select(
        F.col("row_id").alias("doc_id"),
        F.lower(F.regexp_replace("category", r"^\s+|\s+$", "")).alias("group"))
    out = topics.group_topic_profile(model.doc_weights(), categories, model.params.k)
    return out.select(F.col("group").alias("category"), F.col("topic").cast("int"),
                      F.col("n_docs").cast("long"), "mean_weight")


def patient_topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and chart year, the mean EM topic mixture of their notes.

    ``subject_id, chart_year, topic, n_docs, mean_weight, change``: n_docs
    counts the patient's notes of that year with a vocabulary term, and
    ``change`` is the mean weight minus that of the patient's previous
    year with notes (NULL for the first). The mixture averages are hash
    aggregations with partial sums, so a patient with a large share of all
    notes is spread over every task; the window over years then sees at
    most one row per year.
    """
    model, _ = note_em_model(spark, data_dir)
    groups = notes(spark, data_dir, "subject_id", "chartdate").select(
        F.col("row_id").alias("doc_id"), "subject_id",
        F.year("chartdate").alias("chart_year"))
    profile = topics.group_topic_profile(model.doc_weights(), groups, model.params.k,
                                         keys=("subject_id", "chart_year"))
    by_year = Window.partitionBy("subject_id", "topic").orderBy("chart_year")
    return profile.select(
        "subject_id", "chart_year", F.col("topic").cast("int"),
        F.col("n_docs").cast("long"), "mean_weight",
        (F.col("mean_weight") - F.lag("mean_weight").over(by_year)).alias("change"))


def topic_terms_with_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top terms of each topic with their corpus count and token share."""
    model, bow = note_em_model(spark, data_dir)
    return topics.topic_terms_with_corpus_counts(em_top_terms(model), bow.vocab)


def topic_token_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, tokens, share``: how much of the corpus each topic accounts for."""
    model, _ = note_em_model(spark, data_dir)
    return topics.topic_token_shares(model.topic_tokens())


def em_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """``update, n_tokens, log_likelihood_per_token, perplexity`` of every update.

    Update 0 is the md5 start, then one row per update of the fit. Each
    row scores the whole corpus under that update's MAP estimates of θ and
    φ, read from the saved state, so the curve shows when more updates stop
    paying off. Perplexity is exp(−log-likelihood per token).
    """
    state_dir = fresh_dir(spark, "em-state")
    model, bow = note_em_model(spark, data_dir, state_dir=state_dir)
    state = EMState(spark, state_dir)
    counts = prepare_counts(bow.counts())
    parts = []
    for i in range(model.params.max_iter + 1):
        docs, terms = state.read_cells(i)
        ll = log_likelihood(counts, docs, terms, model.params)
        parts.append(ll.select(F.lit(i).alias("update"), "n_tokens",
                               (F.col("log_likelihood") / F.col("n_tokens"))
                               .alias("log_likelihood_per_token")))
    scores = reduce(DataFrame.unionByName, parts)
    return scores.select("update", "n_tokens", "log_likelihood_per_token",
                         F.exp(-F.col("log_likelihood_per_token")).alias("perplexity"))


def em_resume(spark: SparkSession, data_dir: str, stop_after: int = 4) -> DataFrame:
    """Stop a fit after ``stop_after`` updates, resume it in a new session, finish it.

    Returns ``term_id, topic, weight`` after the last update; the values
    equal those of an uninterrupted fit.
    """
    state_dir = fresh_dir(spark, "em-state")
    note_em_model(spark, data_dir, state_dir=state_dir, stop_after=stop_after)
    fresh = spark.newSession()
    bow = note_bag_of_words(fresh, data_dir)
    model = resume_em(bow.counts(), bow.vocab, state_dir)
    return model.term_weights()


def em_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model, load it in a new session and rank its top terms."""
    model, _ = note_em_model(spark, data_dir)
    path = fresh_dir(spark, "em-model")
    model.save(path)
    loaded = EMModel.load(spark.newSession(), path)
    return em_top_terms(loaded)


def write_doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every note's ranked topics as typed rows and read them back."""
    model, _ = note_em_model(spark, data_dir)
    path = fresh_dir(spark, sinks.TOP_TOPICS_PER_DOC)
    sinks.write_rows(topics.top_topics_from_state(model.docs, model.params.k), path)
    return spark.read.parquet(path)


def write_top_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top note of each topic as typed rows and read them back."""
    model, _ = note_em_model(spark, data_dir)
    path = fresh_dir(spark, sinks.TOP_DOCS_PER_TOPIC)
    sinks.write_rows(topics.top_documents_per_topic(model.doc_weights(), 1), path)
    return spark.read.parquet(path)


def write_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the note model's report as one text file and read its lines back."""
    model, _ = note_em_model(spark, data_dir)
    path = fresh_dir(spark, sinks.TOPICS)
    sinks.write_topic_report(format_topic_report(em_top_terms(model), model.params.k), path)
    return sinks.read_topic_report(spark, path)


def write_model_outputs(model: EMModel, root: str, overwrite: bool = False,
                        n_terms: int = TERMS_PER_TOPIC, n_docs: int = 1) -> None:
    """Lay out report, topics per document and documents per topic under ``root``.

    All three results are computed and checkpointed first; only then are
    the folders written, so with ``overwrite`` an earlier run stays readable
    until the new results exist, and nothing else under ``root`` is touched.
    Without ``overwrite`` an existing folder fails the call before writing.
    """
    spark = model.vocab.sparkSession
    base = root.rstrip("/")
    targets = {name: f"{base}/{name}" for name in sinks.OUTPUTS}
    if not overwrite:
        existing = [p for p in targets.values() if path_exists(spark, p)]
        if existing:
            raise FileExistsError(f"output already exists: {', '.join(existing)}")
    k = model.params.k
    report = checkpoint(format_topic_report(em_top_terms(model, n_terms), k))
    per_doc = checkpoint(topics.top_topics_from_state(model.docs, k))
    per_topic = checkpoint(topics.top_documents_per_topic(model.doc_weights(), n_docs))
    sinks.write_topic_report(report, targets[sinks.TOPICS], overwrite)
    sinks.write_rows(per_doc, targets[sinks.TOP_TOPICS_PER_DOC], overwrite)
    sinks.write_rows(per_topic, targets[sinks.TOP_DOCS_PER_TOPIC], overwrite)


def output_row_counts(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``output, rows``: lines or rows read back from each output folder."""
    base = root.rstrip("/")
    parts = [spark.read.text(f"{base}/{sinks.TOPICS}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(sinks.TOPICS).alias("output"), "rows")]
    for name in (sinks.TOP_TOPICS_PER_DOC, sinks.TOP_DOCS_PER_TOPIC):
        parts.append(spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("output"), "rows"))
    for name in extra:
        parts.append(spark.read.text(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("output"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("output", F.col("rows").cast("long"))


def write_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the note model, lay out its three outputs and count them back."""
    model, _ = note_em_model(spark, data_dir)
    root = fresh_dir(spark, "topic-outputs")
    write_model_outputs(model, root)
    return output_row_counts(spark, root)


def notes_to_patient_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw notes to every patient's topics by falling weight.

    A document is a patient: per-note counts are summed by subject_id, so
    no per-patient string is ever built. The three outputs are written
    under a fresh root; the returned rows are the topics per patient.
    """
    bow = note_bag_of_words(spark, data_dir, "subject_id")
    model = lda_em(bow.grouped_counts("subject_id"), bow.vocab, k=TOPICS, max_iter=UPDATES,
                   seed=SEED, vocab_size=bow.vocab_size)
    root = fresh_dir(spark, "patient-topics")
    write_model_outputs(model, root)
    return spark.read.parquet(f"{root}/{sinks.TOP_TOPICS_PER_DOC}")
