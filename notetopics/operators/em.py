"""Latent Dirichlet Allocation fitted by expectation-maximization, as Spark jobs.

The model keeps expected topic counts for every term *and* every document,
so each document's own topic mixture comes out of the fit (the per-document
weights are what the main job reports). It is the MAP-EM update of Asuncion
et al., "On Smoothing and Inference for Topic Models" (UAI 2009). For a
document d, term w, topic t and vocabulary size V::

    g[d,w,t] ∝ (N[w,t] + η − 1) · (N[d,t] + α − 1) / (N[t] + V·(η − 1))   (normalized over t)
    N[w,t] = Σ_d cnt·g      N[d,t] = Σ_w cnt·g      N[t] = Σ_w N[w,t]

Layout, chosen for corpora far larger than memory:

* The counts are hash-partitioned by ``doc_id`` once, a row with all terms for
  each document, and checkpointed; they are never shuffled again. There are as many
  partitions as the counts need, since every update starts tasks for each.
* The document state (doc_id, k cells) is dealt to the same partitions once per update
  and checkpointed there, so joining it to the documents moves no row of either.
* Numpy works on the pairs of many documents at once (see ``em_steps``), so an
  update costs a few array operations per pair and topic.
* The term estimates φ[w,t] = (N[w,t] + η − 1) / (N[t] + V·(η − 1)) are bounded
  by the vocabulary size times k and are sent to every task; the sums behind them
  combine within a task, so each ships at most V rows. Larger models join the
  estimates to one row per document and term instead.
* One pass over the documents gives both sums of an update.
* Every update's state is written to a state folder under the shared
  checkpoint directory, which cuts the lineage, survives lost executors and
  lets a stopped fit resume from its last complete update.

The start is deterministic and independent of partitioning:
``g ∝ 1 + int(first 8 hex digits of md5("seed:doc_id:term_id:t"))``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import em_steps
from ..session import (as_column, checkpoint_partitioned, discard, fresh_dir, list_names,
                       path_exists, stored)

# Term states above this many cells (8 bytes each) are joined by shuffle
# instead of being sent to every task.
MAX_BROADCAST_CELLS = 10_000_000
#: Document-term pairs that a partition of a fit holds; fewer where cores would be idle.
PARTITION_PAIRS = 1_000_000


@dataclass(frozen=True)
class EMParams:
    """Parameters of an EM fit; ``alpha`` and ``eta`` are the Dirichlet priors."""

    k: int
    max_iter: int
    alpha: float
    eta: float
    seed: int
    vocab_size: int

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "EMParams":
        return EMParams(**json.loads(text))

    def with_vocabulary(self, size: int) -> "EMParams":
        """The same parameters for a vocabulary of another size."""
        return replace(self, vocab_size=size)


def em_params(k: int, max_iter: int, vocab_size: int, alpha: float | None = None,
              eta: float | None = None, seed: int = 42) -> EMParams:
    """Checked parameters; automatic priors are α = 50/k + 1 and η = 1.1."""
    if not isinstance(k, int) or isinstance(k, bool) or k < 2:
        raise ValueError(f"k must be an integer of at least 2, got {k!r}")
    if not isinstance(max_iter, int) or isinstance(max_iter, bool) or max_iter < 1:
        raise ValueError(f"max_iter must be an integer of at least 1, got {max_iter!r}")
    if vocab_size < 1:
        raise ValueError("the vocabulary is empty")
    alpha = 50.0 / k + 1.0 if alpha is None else float(alpha)
    eta = 1.1 if eta is None else float(eta)
    if not alpha > 1.0:
        raise ValueError(f"alpha must be greater than 1, got {alpha}")
    if not eta > 1.0:
        raise ValueError(f"eta must be greater than 1, got {eta}")
    return EMParams(k=k, max_iter=max_iter, alpha=alpha, eta=eta, seed=int(seed),
                    vocab_size=int(vocab_size))


def _names(prefix: str, k: int) -> list[str]:
    return [f"{prefix}{t}" for t in range(k)]


def _total(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def prepared_partitions(spark: SparkSession) -> int:
    """How many partitions the counts of :func:`prepare_counts` are dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fit_partitions(spark: SparkSession, pairs: int) -> int:
    """How many partitions the documents of a fit and their state are dealt to.

    Every update starts a few tasks for each, so there are as many as ``pairs``
    needs and not more, but one for every core.
    """
    return max(spark.sparkContext.defaultParallelism, -(-pairs // PARTITION_PAIRS))


def prepare_counts(counts: DataFrame) -> DataFrame:
    """Counts as doubles, hash-partitioned by ``doc_id`` and checkpointed.

    Every scoring of an update reads this table and joins the document state on its
    partitioning, so the corpus itself is shuffled once for all of them.
    """
    typed = counts.select(as_column(counts, "doc_id", "doc_id", "bigint"),
                          as_column(counts, "term_id", "term_id", "int"),
                          as_column(counts, "cnt", "cnt", "double"))
    return checkpoint_partitioned(typed.repartition(
        prepared_partitions(counts.sparkSession), "doc_id"))


def prepare_documents(counts: DataFrame) -> DataFrame:
    """``doc_id, terms, counts``: a row per document, hash-partitioned by it and checkpointed."""
    typed = counts.select(as_column(counts, "doc_id", "doc_id", "bigint"), F.struct(
        F.col("term_id").cast("int").alias("term"), F.col("cnt").cast("double").alias("cnt")).alias("pair"))
    documents = stored(typed.groupBy("doc_id").agg(F.collect_list("pair").alias("pairs")).select(
        "doc_id", F.col("pairs.term").alias("terms"), F.col("pairs.cnt").alias("counts")), "documents")
    pairs = documents.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    dealt = checkpoint_partitioned(documents.repartition(
        fit_partitions(counts.sparkSession, pairs), "doc_id"))
    discard(documents)
    return dealt


def document_pairs(documents: DataFrame) -> DataFrame:
    """The rows of :func:`prepare_documents` as ``doc_id, term_id, cnt``, in the same partitions."""
    return documents.select("doc_id", F.inline(F.arrays_zip("terms", "counts")).alias("term_id", "cnt"))


def _cells(values: list[Column]) -> Column:
    return F.array(*values)


def _spread(weights: DataFrame, k: int, value: str) -> DataFrame:
    """``doc_id, term_id, c``: ``cnt`` spread over topics in proportion to ``value``.

    ``value`` is an array of k non-negative cells per row; ``c[t]`` is
    ``cnt · value[t] / Σ value``. The sum is one projection and the spread
    another, so every cell is computed once per row.
    """
    v = F.col(value)
    scaled = weights.select("doc_id", "term_id", value,
                            (F.col("cnt") / _total([v[t] for t in range(k)])).alias("scale"))
    return scaled.select("doc_id", "term_id",
                         _cells([F.col("scale") * v[t] for t in range(k)]).alias("c"))


def start_weights(counts: DataFrame, k: int, seed: int) -> DataFrame:
    """``doc_id, term_id, c`` of the deterministic md5 start (``c = cnt · g``)."""
    hashes = [
        F.lit(1.0) + F.conv(F.substring(F.md5(F.concat_ws(
            ":", F.lit(str(seed)), F.col("doc_id").cast("string"),
            F.col("term_id").cast("string"), F.lit(str(t)))), 1, 8), 16, 10).cast("double")
        for t in range(k)]
    return _spread(counts.select("doc_id", "term_id", "cnt", _cells(hashes).alias("h")), k, "h")


def estimated_start(counts: DataFrame, estimates: DataFrame, params: EMParams) -> DataFrame:
    """``doc_id, term_id, c`` of a start from given topics: ``g ∝ p`` in every document.

    ``estimates`` holds ``term_id, p`` (k cells) for every term of the counts.
    """
    return _spread(counts.join(_small(estimates, params), "term_id"), params.k, "p")


def cell_sums(weighted: DataFrame, key: str, k: int) -> DataFrame:
    """``<key>, n``: the k topic cells of ``doc_id, term_id, c`` summed by one of the ids."""
    sums = weighted.groupBy(key).agg(*[F.sum(F.col("c")[t]).alias(f"n{t}") for t in range(k)])
    return sums.select(key, _cells([F.col(f"n{t}") for t in range(k)]).alias("n"))


def _small(terms: DataFrame, params: EMParams) -> DataFrame:
    """A term table marked for broadcast if its size, known from the parameters, allows it."""
    return F.broadcast(terms) if params.vocab_size * params.k <= MAX_BROADCAST_CELLS else terms


def term_estimates(terms: DataFrame, params: EMParams,
                   totals: DataFrame | None = None) -> DataFrame:
    """``term_id, p``: the MAP estimates φ[w,t] of a term state (``n`` as k cells).

    The k totals N[t] are summed from the same state, or from ``totals`` where
    ``terms`` holds only some of the terms that they count.
    """
    source = terms if totals is None else totals
    row = source.agg(_cells([F.sum(F.col("n")[t]) for t in range(params.k)]).alias("s"))
    smooth = params.vocab_size * (params.eta - 1.0)
    n, s = F.col("n"), F.col("s")
    return terms.crossJoin(F.broadcast(row)).select("term_id", _cells(
        [(n[t] + F.lit(params.eta - 1.0)) / (s[t] + F.lit(smooth)) for t in range(params.k)])
        .alias("p"))


def _scored(counts: DataFrame, docs: DataFrame, terms: DataFrame, params: EMParams) -> DataFrame:
    """The counts with ``u``, φ[w,t] · (N[d,t] + α − 1) as k cells, and the document's ``d``."""
    joined = (counts.join(docs.select("doc_id", F.col("n").alias("d")).hint("shuffle_hash"), "doc_id")
              .join(_small(term_estimates(terms, params), params), "term_id"))
    d, p = F.col("d"), F.col("p")
    return joined.select("doc_id", "term_id", "cnt", "d", _cells(
        [p[t] * (d[t] + F.lit(params.alpha - 1.0)) for t in range(params.k)]).alias("u"))


def weighted_responsibilities(counts: DataFrame, docs: DataFrame, terms: DataFrame,
                              params: EMParams) -> DataFrame:
    """One E-step: ``doc_id, term_id, c`` (``c = cnt · g``) from the previous state.

    ``docs`` and ``terms`` hold ``doc_id``/``term_id`` and ``n`` (k cells).
    Topic cells travel as arrays, which keeps every operator narrow enough for
    whole-stage code generation whatever k is.
    """
    return _spread(_scored(counts, docs, terms, params), params.k, "u")


def to_columns(state: DataFrame, key: str, k: int) -> DataFrame:
    """A state with ``n`` as k columns ``n0..n{k-1}``."""
    return state.select(key, *[F.col("n")[t].alias(f"n{t}") for t in range(k)])


def to_cells(state: DataFrame, key: str, k: int) -> DataFrame:
    """A state with columns ``n0..n{k-1}`` as one array column ``n``."""
    return state.select(key, _cells([F.col(c) for c in _names("n", k)]).alias("n"))


def log_likelihood(counts: DataFrame, docs: DataFrame, terms: DataFrame,
                   params: EMParams) -> DataFrame:
    """One row ``n_tokens, log_likelihood``: Σ cnt · log Σ_t θ[d,t] φ[w,t].

    ``docs`` and ``terms`` are states with ``n`` as k cells. The estimates
    are the MAP ones of the state, with
    θ[d,t] = (N[d,t] + α − 1) / (Σ_t N[d,t] + k(α − 1)).
    """
    k = params.k
    u, d = F.col("u"), F.col("d")
    doc_total = _total([d[t] for t in range(k)]) + F.lit(k * (params.alpha - 1.0))
    p = _total([u[t] for t in range(k)]) / doc_total
    return _scored(counts, docs, terms, params).agg(
        F.sum("cnt").cast("long").alias("n_tokens"),
        F.sum(F.col("cnt") * F.log(p)).alias("log_likelihood"))


class EMState:
    """The saved states of one fit: ``<dir>/params``, ``<dir>/input`` and ``<dir>/update-NNNNN``.

    An update has two Parquet tables, ``docs`` and ``terms``, each with its id
    and ``n`` (k cells). It is complete once Spark's commit marker ``_SUCCESS``
    exists in both, which the commit protocol writes only after every file of
    a job is in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _update_dir(self, i: int) -> str:
        return f"{self.path}/update-{i:05d}"

    def write_params(self, params: EMParams) -> None:
        self.spark.createDataFrame([(params.to_json(),)], "params string").coalesce(1) \
            .write.mode("overwrite").json(f"{self.path}/params")

    def read_params(self) -> EMParams:
        if not path_exists(self.spark, f"{self.path}/params/_SUCCESS"):
            raise FileNotFoundError(f"no EM fit parameters under {self.path}")
        return EMParams.from_json(self.spark.read.json(f"{self.path}/params").first()[0])

    def write_input(self, counts: DataFrame, vocab: DataFrame) -> None:
        """Remember which counts and vocabulary the fit runs on."""
        self.spark.createDataFrame([input_digest(counts, vocab)], INPUT_DIGEST).coalesce(1) \
            .write.json(f"{self.path}/input")

    def check_input(self, counts: DataFrame, vocab: DataFrame) -> None:
        """Refuse counts or a vocabulary other than those of the saved updates."""
        saved = self.spark.read.schema(INPUT_DIGEST).json(f"{self.path}/input").first()
        if tuple(saved) != input_digest(counts, vocab):
            raise ValueError(f"the counts or the vocabulary changed since the fit under {self.path}")

    def write_sums(self, i: int, docs: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write both states of update ``i``, side by side, and return them.

        The documents stay in the partitions that ``docs`` has.
        """
        def write_docs() -> DataFrame:
            kept = checkpoint_partitioned(docs)
            kept.write.mode("overwrite").parquet(f"{self._update_dir(i)}/docs")
            return kept

        with ThreadPoolExecutor(1) as beside:
            kept = beside.submit(write_docs)
            terms.write.mode("overwrite").parquet(f"{self._update_dir(i)}/terms")
            return kept.result(), self._table(i, "terms", "term_id int")

    def _table(self, i: int, kind: str, key: str) -> DataFrame:
        return self.spark.read.schema(f"{key}, n array<double>").parquet(
            f"{self._update_dir(i)}/{kind}")

    def is_complete(self, i: int) -> bool:
        return all(path_exists(self.spark, f"{self._update_dir(i)}/{kind}/_SUCCESS")
                   for kind in ("docs", "terms"))

    def read_cells(self, i: int) -> tuple[DataFrame, DataFrame]:
        """``(docs, terms)`` of update ``i`` with ``n`` as k cells."""
        if not self.is_complete(i):
            raise ValueError(f"update {i} under {self.path} is not complete")
        return self._table(i, "docs", "doc_id long"), self._table(i, "terms", "term_id int")

    def read_terms(self, first: int, last: int) -> DataFrame:
        """``update, term_id, n`` of several updates at once."""
        folders = [f"{self._update_dir(i)}/terms" for i in range(first, last + 1)]
        update = F.regexp_extract(F.col("_metadata.file_path"), "update-([0-9]+)/terms/", 1)
        return self.spark.read.schema("term_id int, n array<double>").parquet(*folders).select(
            update.cast("int").alias("update"), "term_id", "n")

    def read(self, i: int, k: int) -> tuple[DataFrame, DataFrame]:
        """``(docs, terms)`` of update ``i`` with columns ``n0..n{k-1}``."""
        docs, terms = self.read_cells(i)
        return to_columns(docs, "doc_id", k), to_columns(terms, "term_id", k)

    def last_complete(self) -> int | None:
        done = [int(n.split("-")[1]) for n in list_names(self.spark, self.path)
                if n.startswith("update-")]
        done = [i for i in sorted(done) if self.is_complete(i)]
        return done[-1] if done else None


@dataclass
class EMModel:
    """A fitted EM model: parameters, vocabulary and both states."""

    params: EMParams
    vocab: DataFrame
    docs: DataFrame
    terms: DataFrame

    def term_weights(self) -> DataFrame:
        """``term_id, topic, weight`` with weight = N[w,t] / N[t]."""
        k = self.params.k
        totals = self.terms.agg(*[F.sum(f"n{t}").alias(f"s{t}") for t in range(k)])
        cells = F.array(*[F.struct(F.lit(t).alias("topic"),
                                   (F.col(f"n{t}") / F.col(f"s{t}")).alias("weight"))
                          for t in range(k)])
        return (self.terms.crossJoin(F.broadcast(totals))
                .select("term_id", F.inline(cells)))

    def doc_weights(self) -> DataFrame:
        """``doc_id, topic, weight`` with weight = N[d,t] / Σ_t N[d,t]."""
        k = self.params.k
        total = _total([F.col(f"n{t}") for t in range(k)])
        cells = F.array(*[F.struct(F.lit(t).alias("topic"), (F.col(f"n{t}") / total)
                                   .alias("weight")) for t in range(k)])
        return self.docs.select("doc_id", F.inline(cells))

    def topic_tokens(self) -> DataFrame:
        """``topic, tokens``: N[t], the expected token occurrences of each topic."""
        k = self.params.k
        row = self.terms.agg(*[F.sum(f"n{t}").alias(f"n{t}") for t in range(k)])
        cells = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(f"n{t}").alias("tokens"))
                          for t in range(k)])
        return row.select(F.inline(cells))

    def save(self, path: str) -> None:
        """Write vocabulary, parameters and both states, then a completion marker."""
        spark = self.vocab.sparkSession
        base = path.rstrip("/")
        self.vocab.write.mode("errorifexists").parquet(f"{base}/vocabulary")
        self.docs.write.mode("errorifexists").parquet(f"{base}/docs")
        self.terms.write.mode("errorifexists").parquet(f"{base}/terms")
        EMState(spark, base).write_params(self.params)
        spark.createDataFrame([("em",)], "model string").coalesce(1).write.json(
            f"{base}/complete")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "EMModel":
        """Load a saved model; a folder without a complete model is refused."""
        base = path.rstrip("/")
        if not path_exists(spark, f"{base}/complete/_SUCCESS"):
            raise FileNotFoundError(f"no complete EM model under {path}")
        params = EMState(spark, base).read_params()
        return EMModel(params=params, vocab=spark.read.parquet(f"{base}/vocabulary"),
                       docs=spark.read.parquet(f"{base}/docs"),
                       terms=spark.read.parquet(f"{base}/terms"))


def term_array(terms: DataFrame, k: int) -> np.ndarray:
    """A term state on the driver, k × terms; ids that it lacks have no counts."""
    table = terms.select("term_id", "n").toArrow().combine_chunks()
    ids = table.column("term_id").to_numpy()
    n = np.zeros((int(ids.max(initial=-1)) + 1, k))
    n[ids] = table.column("n").combine_chunks().flatten().to_numpy().reshape(-1, k)
    return np.ascontiguousarray(n.T)


#: What becomes of the sums of one pass over the documents before both states read them.
Hold = Callable[[DataFrame], DataFrame]


def _lazy(sums: DataFrame) -> DataFrame:
    return sums


def _write_once(state: EMState, i: int, make: Callable[..., tuple[DataFrame, DataFrame]],
                *given) -> tuple[DataFrame, DataFrame]:
    """Write the states that ``make`` returns as update ``i``, from one pass over the documents."""
    held: list[DataFrame] = []

    def hold(sums: DataFrame) -> DataFrame:
        held.append(stored(sums, "em-sums"))
        return held[0]

    written = state.write_sums(i, *make(*given, hold))
    discard(*held)
    return written


def _summed(documents: DataFrame, weigh: em_steps.Weigher, k: int, partitions: int,
            hold: Hold) -> tuple[DataFrame, DataFrame]:
    """Both states, from documents with ``terms``, ``counts`` and, after the start, ``n``.

    The document state is dealt to as many ``partitions`` as the documents.
    """
    sums = hold(documents.mapInArrow(lambda batches: em_steps.topic_sums(batches, k, weigh),
                                     "doc_id long, term_id int, n array<double>"))
    docs = sums.where("doc_id is not null").select("doc_id", "n").repartition(partitions, "doc_id")
    # a task has summed its terms already, so their rows are few
    terms = (sums.where("term_id is not null").select("term_id", "n")
             .repartition(documents.sparkSession.sparkContext.defaultParallelism, "term_id")
             .groupBy("term_id").agg(*[F.sum(F.col("n")[t]).alias(f"n{t}") for t in range(k)]))
    return docs, to_cells(terms, "term_id", k)


def _started(documents: DataFrame, params: EMParams, start: DataFrame | None,
             hold: Hold = _lazy) -> tuple[DataFrame, DataFrame]:
    """Both states of the md5 start, or of one from given topics (``term_id, p``)."""
    k, partitions = params.k, documents.rdd.getNumPartitions()
    if params.vocab_size * k > MAX_BROADCAST_CELLS:
        pairs = document_pairs(documents)
        weighted = (start_weights(pairs, k, params.seed) if start is None
                    else estimated_start(pairs, start, params))
        return cell_sums(weighted, "doc_id", k), cell_sums(weighted, "term_id", k)
    if start is None:
        return _summed(documents, em_steps.start_weigher(k, params.seed), k, partitions, hold)
    topics = documents.sparkSession.sparkContext.broadcast(
        term_array(start.select("term_id", F.col("p").alias("n")), k))
    return _summed(documents, em_steps.update_weigher(topics, 0.0), k, partitions, hold)


def _updated(documents: DataFrame, docs: DataFrame, terms: DataFrame, params: EMParams,
             hold: Hold = _lazy) -> tuple[DataFrame, DataFrame]:
    """Both states after one more update."""
    k = params.k
    if params.vocab_size * k > MAX_BROADCAST_CELLS:
        weighted = weighted_responsibilities(document_pairs(documents), docs, terms, params)
        return cell_sums(weighted, "doc_id", k), cell_sums(weighted, "term_id", k)
    n, smooth = term_array(terms, k), params.eta - 1.0
    topics = documents.sparkSession.sparkContext.broadcast(
        (n + smooth) / (n.sum(1, keepdims=True) + params.vocab_size * smooth))
    return _summed(documents.join(docs.hint("shuffle_hash"), "doc_id"),
                   em_steps.update_weigher(topics, params.alpha - 1.0), k,
                   documents.rdd.getNumPartitions(), hold)


def _run(documents: DataFrame, docs: DataFrame, terms: DataFrame, state: EMState,
         params: EMParams, first: int, last: int) -> None:
    """Apply updates ``first`` to ``last``; ``docs`` is partitioned like ``documents``."""
    for i in range(first, last + 1):
        docs, terms = _write_once(state, i, _updated, documents, docs, terms, params)


INPUT_DIGEST = "pairs long, pairs_hash long, terms long, terms_hash long"


def input_digest(counts: DataFrame, vocab: DataFrame) -> tuple[int, int, int, int]:
    """Row counts and order-free hashes of the counts and the vocabulary."""
    def digest(df: DataFrame, columns: list[str]) -> tuple[int, int]:
        return tuple(df.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64(
            *[F.col(c).cast("string") for c in columns])), F.lit(0))).first())

    return digest(counts, ["doc_id", "term_id", "cnt"]) + digest(
        vocab, [c for c in ("term_id", "term") if c in vocab.columns])


def lda_em(counts: DataFrame, vocab: DataFrame, k: int = 3, max_iter: int = 10,
           alpha: float | None = None, eta: float | None = None, seed: int = 42,
           state_dir: str | None = None, stop_after: int | None = None,
           vocab_size: int | None = None, start: DataFrame | None = None) -> EMModel:
    """Fit EM LDA on ``counts`` (doc_id, term_id, cnt) over ``vocab``.

    Runs exactly ``max_iter`` updates from the md5 start (or stops after
    ``stop_after`` updates, leaving a resumable state). Each update's state
    is saved under ``state_dir`` (a fresh folder under the checkpoint
    directory by default); a folder that already holds a fit is refused.
    Documents without terms take no part. ``start`` holds topics to start from
    instead: ``term_id, p`` (k cells) for every term of the vocabulary.
    """
    v = vocab.count() if vocab_size is None else vocab_size
    params = em_params(k, max_iter, v, alpha, eta, seed)
    return _fit(prepare_documents(counts), vocab, params, state_dir, stop_after, start)


def lda_em_fits(counts: DataFrame, vocab: DataFrame, settings: list[EMParams],
                state_dirs: list[str] | None = None) -> list[EMModel]:
    """One fit for each of several settings over the same counts, side by side.

    The counts are prepared once. An update of one fit waits for small steps
    most of its time, so the fits share the cluster well.
    """
    prepared = prepare_documents(counts)
    dirs = state_dirs or [None] * len(settings)
    with ThreadPoolExecutor(max(1, len(settings))) as beside:
        return list(beside.map(lambda s, d: _fit(prepared, vocab, s, d), settings, dirs))


def _fit(prepared: DataFrame, vocab: DataFrame, params: EMParams, state_dir: str | None,
         stop_after: int | None = None, start: DataFrame | None = None) -> EMModel:
    spark = prepared.sparkSession
    state = EMState(spark, state_dir or fresh_dir(spark, "em-state"))
    if path_exists(spark, f"{state.path}/params"):
        raise ValueError(f"{state.path} already holds a fit: resume it or name another folder")
    state.write_input(document_pairs(prepared), vocab)
    state.write_params(params)
    docs, terms = _write_once(state, 0, _started, prepared, params, start)
    last = params.max_iter if stop_after is None else min(stop_after, params.max_iter)
    _run(prepared, docs, terms, state, params, 1, last)
    docs, terms = state.read(last, params.k)
    return EMModel(params=params, vocab=vocab, docs=docs, terms=terms)


def resume_em(counts: DataFrame, vocab: DataFrame, state_dir: str,
              from_update: int | None = None) -> EMModel:
    """Continue a stopped fit from its last complete update to ``max_iter``.

    ``from_update`` names the update to continue from; it must be complete.
    No update is applied twice: the fit continues at the next one. Counts or a
    vocabulary that changed since the stop are refused.
    """
    spark = counts.sparkSession
    state = EMState(spark, state_dir)
    params = state.read_params()
    start = state.last_complete() if from_update is None else from_update
    if start is None:
        raise ValueError(f"no complete update under {state_dir}")
    if not state.is_complete(start):
        raise ValueError(f"update {start} under {state_dir} is not complete")
    prepared = prepare_documents(counts)
    state.check_input(document_pairs(prepared), vocab)
    docs, terms = state.read_cells(start)
    docs = checkpoint_partitioned(docs.repartition(prepared.rdd.getNumPartitions(), "doc_id"))
    _run(prepared, docs, terms, state, params, start + 1, params.max_iter)
    docs, terms = state.read(params.max_iter, params.k)
    return EMModel(params=params, vocab=vocab, docs=docs, terms=terms)
