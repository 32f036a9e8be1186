"""Passages that repeat across documents, found with compact windows.

Under a min-hash, all parts of a text that share their smallest word 5-gram form
one compact window, a node of the Cartesian tree over the hashed grams. Only
windows long enough for a passage matter, about two per passage length. Windows
of different texts with the same smallest gram, and the same smallest gram on
one side of it, are likely to hold the same passage. Such texts are compared gram by
gram, which verifies the passage and finds where it begins and ends.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetopics.llm.components import sized_broadcast
from notetopics.llm.jaccard_join import MIX, _mixed, shingle_hashes
from notetopics.session import stored
from notetopics.sources.tables import read_table

GRAM = 5
#: Min-hash functions. Equal passages meet under each of them, near copies under most:
#: all of 300 simulated passages of 50 words with one changed in the middle did.
FUNCTIONS = 6
#: Equal grams in a row from which texts are aligned, and the widest gap between such runs.
SEED = 4
GAP = 3 * GRAM + 2
NEAR_SHIFTS = sorted(range(-GAP - GRAM, GAP + GRAM + 1), key=abs)
#: Grams of texts whose windows are found together, few enough for the processor's cache.
TOGETHER = 50_000
SPANS = "array<struct<start:int,end:int>>"


def _least(v: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        v = np.minimum(v[:-step], v[step:])
        done += step
    return v


def _covered(v: np.ndarray, width: int) -> np.ndarray:
    """Whether a value is the smallest of some run of ``width`` values that holds it."""
    low = _least(v, width)
    gap = np.zeros(width - 1, v.dtype)
    most = ~_least(~np.concatenate([gap, low, gap]), width)
    return most >= v


def window_signs(grams: np.ndarray, least: int, gaps: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of compact windows of at least ``least`` grams, and the positions of their centres.

    A window's centre holds its smallest gram. ``grams`` are those of one text, or of
    several with one place between them; ``gaps`` lists these places, which no window crosses.
    """
    side = (least - 1) // 2
    if len(grams) < least:
        return np.zeros(0, np.uint64), np.zeros(0, int)
    # positions in the low bits put equal grams in order
    place = np.uint64((1 << len(grams).bit_length()) - 1)
    order = np.arange(1, len(grams) + 1, dtype=np.uint64)
    edge = np.zeros(side, np.uint64)
    signs, places = [], []
    for f in range(FUNCTIONS):
        v = _mixed(grams + np.uint64((2 * f + 1) * int(MIX) % (1 << 64)))
        ordered = v & ~place | order
        if gaps is not None:
            ordered[gaps] = 0
        c = np.nonzero(_covered(ordered, least) & (ordered > 0))[0]
        low = _least(np.concatenate([edge, ordered, edge]), side)
        for at in (c, c + side + 1):
            inside = low[at] > ordered[c]
            centre = c[inside]
            beside = (low[at[inside]] & place).astype(int) - 1
            signs.append(_mixed(v[centre] + v[beside] * MIX))
            places.append(centre)
    return np.concatenate(signs), np.concatenate(places)


def _run_starts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of equal numbers in both whose predecessors differ."""
    n = int(max(a.max(), b.max())) + 3
    keys, theirs = a * n + np.append(n - 2, a[:-1]), b * n + np.append(n - 1, b[:-1])
    order = np.argsort(theirs, kind="stable")
    theirs = theirs[order]
    # the places in b of a number of a, without those that have the same predecessor
    first = np.concatenate([np.searchsorted(theirs, a * n), np.searchsorted(theirs, keys, "right")])
    size = np.concatenate([np.searchsorted(theirs, keys), np.searchsorted(theirs, a * n + n)]) - first
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(np.tile(np.arange(len(a)), 2), size), order[np.repeat(first, size) + inside]


def equal_runs(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """(start in a, start in b, length) of all equal runs of ``SEED`` grams or more."""
    if min(len(a), len(b)) < SEED:
        return []
    x = np.concatenate([a, b]).astype(np.uint64)
    seeds = x[:len(x) - SEED + 1]
    for i in range(1, SEED):
        seeds = seeds * MIX + x[i:len(seeds) + i]
    own = len(a) - SEED + 1
    number = np.unique(np.concatenate([seeds[:own], seeds[len(a):]]), return_inverse=True)[1]
    a, b = number[:own], number[own:]
    i, j = _run_starts(a, b)
    last_i, last_j = _run_starts(a[::-1], b[::-1])
    last_i, last_j = len(a) - 1 - last_i, len(b) - 1 - last_j
    # starts and ends take turns on every shift
    start, end = np.lexsort((i, j - i)), np.lexsort((last_i, last_j - last_i))
    size = last_i[end] - i[start] + SEED
    return sorted(zip(i[start].tolist(), j[start].tolist(), size.tolist(), strict=True))


def _chains(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Runs joined over gaps that a few changed words leave in both texts."""
    chains, tails, many = [], {}, 16
    for run in runs:
        i, j, _ = run
        if len(tails) > many:  # chains that ended too long ago take no more runs
            tails = {s: c for s, c in tails.items() if i - c[-1][0] - c[-1][2] <= GAP}
            many = 2 * len(tails) + 16
        shift = j - i
        chain = tails.get(shift)
        if not (chain and _follows(run, chain[-1])):
            near = [shift + off for off in NEAR_SHIFTS] if len(tails) > len(NEAR_SHIFTS) else sorted(
                [s for s in tails if abs(s - shift) <= GAP + GRAM], key=lambda s: (abs(s - shift), s))
            chain = next((tails[s] for s in near if s in tails and _follows(run, tails[s][-1])), None)
        if chain:
            chain.append(run)
        else:
            chain = [run]
            chains.append(chain)
        tails[shift] = chain
    return chains


def _follows(run: tuple[int, int, int], last: tuple[int, int, int]) -> bool:
    """Whether a run begins near the end of another in both texts."""
    return (-GRAM <= run[0] - last[0] - last[2] <= GAP) and (-GRAM <= run[1] - last[1] - last[2] <= GAP)


def common_passages(a: np.ndarray, b: np.ndarray, least: int,
                    percent: int = 80) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(start, end) of the passages in ``a`` that ``b`` holds, and of those in ``b``.

    Every place of a passage counts, in any order. Equal runs are joined where the texts
    differ by a few words. What is joined is kept if both sides have about ``least``
    grams and are ``percent`` alike as sets; else it is parted at its widest gap.
    """
    ordered = np.sort(b)
    place = np.minimum(np.searchsorted(ordered, a), len(b) - 1)
    if np.count_nonzero(ordered[place] == a) < least * percent // 100:
        return [], []
    held = np.zeros(len(a) + 1, bool), np.zeros(len(b) + 1, bool)
    lists = a.tolist(), b.tolist()
    short = least * 9 // 10
    open_ = sorted((c for c in _chains(equal_runs(a, b)) if len(c) > 1 or c[0][2] >= short), key=lambda c: c[-1][0] + c[-1][2] - c[0][0])
    while open_:
        chain = open_.pop()
        spans = [(chain[0][k], max(r[k] + r[2] for r in chain)) for k in (0, 1)]
        if min(end - start for start, end in spans) < short or all(
                h[start:end].all() for h, (start, end) in zip(held, spans, strict=True)):
            continue
        if len(chain) > 1:
            x, y = (set(t[start:end]) for t, (start, end) in zip(lists, spans, strict=True))
            both = len(x & y)
            if 100 * both < percent * (len(x) + len(y) - both):
                gaps = [max(r[k] - q[k] - q[2] for k in (0, 1)) for q, r in pairwise(chain)]
                cut = gaps.index(max(gaps)) + 1
                open_ += [chain[:cut], chain[cut:]]
                continue
        for h, (start, end) in zip(held, spans, strict=True):
            h[start:end] = True
    edges = [np.nonzero(np.diff(h, prepend=False))[0].tolist() for h in held]
    return tuple(list(zip(e[::2], e[1::2], strict=True)) for e in edges)


def context_keys(grams: np.ndarray, signs: np.ndarray, at: np.ndarray, least: int) -> np.ndarray:
    """Keys of what stands around window centres ``at``; texts with a passage there share some.

    Runs just long enough to count as a passage are hashed from several places before a
    centre on, so that one of them lies within any equal passage around it. The smallest
    grams of these runs, with the window's signature, do the same for near copies.
    """
    run = least * 9 // 10
    if len(grams) < run:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams.astype(np.uint64), run)
    weights = _mixed(np.arange(1, run + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    keys = []
    for before in range(0, least, least - run + 1):
        inside = (at >= before) & (at - before < len(runs))
        some = runs[at[inside] - before]
        keys.append(_mixed((some * weights).sum(1)))
        keys += [_mixed(signs[inside] + _mixed(some + weights[f]).min(1) * MIX) for f in range(3)]
    return np.unique(np.concatenate(keys)).view(np.int64)


def _windows(docs: DataFrame, least: int) -> DataFrame:
    def build(batches):
        done: set[int] = set()
        for batch in batches:
            held, size = [], 0
            for text in batch.column(0):
                grams = shingle_hashes((text.as_py() or "").encode().lower().split(), GRAM)
                same = xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63)
                if len(grams) < least or same in done:  # copies have the same windows
                    continue
                if len(done) < 200_000:
                    done.add(same)
                held.append((same, grams))
                size += len(grams)
                if size > TOGETHER:
                    yield _signed(held, least)
                    held, size = [], 0
            if held:
                yield _signed(held, least)

    return docs.select(F.col("text").cast("string")).mapInArrow(
        build, "sign long, same long, at int")


def _signed(texts: list[tuple[int, np.ndarray]], least: int) -> pa.RecordBatch:
    """Signatures of all windows of some texts (hash, grams)."""
    gap = np.zeros(1, np.uint64)
    ends = np.cumsum([len(grams) + 1 for _, grams in texts])
    signs, at = window_signs(np.concatenate([x for _, grams in texts for x in (grams, gap)]), least, ends - 1)
    owner = np.searchsorted(ends, at, "right")
    return pa.RecordBatch.from_pydict({
        "sign": pa.array(signs.view(np.int64)), "same": pa.array(np.array([same for same, _ in texts])[owner]),
        "at": pa.array((at - np.concatenate([[0], ends])[owner]).astype(np.int32))})


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_grams and same: a hash that equal texts share."""
    def build(batches):
        for batch in batches:
            grams = [shingle_hashes((t.as_py() or "").encode().lower().split(), GRAM)
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_grams": pa.array([len(g) for g in grams], pa.int32()),
                "same": pa.array([xxhash.xxh64_intdigest(g.tobytes()) - (1 << 63) for g in grams],
                                 pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        build, "doc_id long, n_grams int, same long")


def _verified(pairs: DataFrame, items: DataFrame, least: int) -> DataFrame:
    """node, start, end and other of all passages that the texts of ``pairs`` (a, b) share."""
    @F.pandas_udf("array<array<int>>")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([[[side, *span] for side, spans in enumerate(common_passages(
            np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), least)) for span in spans]
            for x, y in zip(a, b, strict=True)])

    found = (pairs.join(items.toDF("a", "a_items"), "a").join(items.toDF("b", "b_items"), "b")
             .select("a", "b", F.explode(shared("a_items", "b_items")).alias("p")))
    first = F.col("p")[0] == 0
    return stored(found.select(
        F.when(first, F.col("a")).otherwise(F.col("b")).alias("node"), F.col("p")[1].alias("start"),
        F.col("p")[2].alias("end"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("other")),
        "passages")


def _met(keyed: DataFrame, chosen: list) -> DataFrame:
    """Pairs (a, b) of every node with the ``chosen`` ones, such as the smallest, that have its key."""
    groups = (keyed.groupBy("key").agg(*[f("node").alias(f"b{i}") for i, f in enumerate(chosen)],
                                       F.min("node").alias("_min"), F.max("node").alias("_max"))
              .where("_min < _max").select("key", F.explode(F.array(
                  *[F.col(f"b{i}") for i in range(len(chosen))])).alias("b")))
    return stored(keyed.join(groups, "key").where("node != b").select(
        F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct(), "pairs")


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of at least ``least_words`` words that other documents hold too.

    Returns doc_id, start and end (words, end exclusive) and other_id, a document
    that holds the passage as well; passages of a document do not overlap. Texts that
    are equal as a whole are one passage each. Null, empty and short texts have none;
    repeated rows are copies of each other; columns but doc_id and text are ignored.
    """
    least = least_words - GRAM + 1
    texts = stored(_texts(docs).where(F.col("n_grams") >= least), "texts")
    nodes = texts.groupBy("same").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    group = Window.partitionBy("sign")
    shared = (_windows(docs, least)
              .withColumn("_one", F.min("same").over(group) == F.max("same").over(group))
              .where("not _one").drop("_one").distinct())
    open_ = stored(shared.join(nodes.where("node is not null"), "same")
                   .select("sign", "node", "at"), "windows")
    needed = stored(open_.select(F.col("node").alias("doc_id")).distinct(), "needed")

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_hashes((t or "").encode().lower().split(), GRAM)
                         .astype(np.uint32).tobytes())

    items = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .join(sized_broadcast(needed), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                   .select(F.col("doc_id").alias("node"), grams("text").alias("items")), "items")
    # every window meets one text of its group
    pairs = _met(open_.select("node", F.col("sign").alias("key")), [F.min])
    passages = _verified(pairs, items, least)
    # groups also hold texts that share a phrase only: where no verified passage explains a
    # window, texts of its group meet by what stands around theirs
    spans = passages.groupBy("node").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    unexplained = open_.join(spans, "node", "left").where(~F.coalesce(F.exists(
        "spans", lambda s: F.col("at").between(s["start"], s["end"])), F.lit(False)))
    left = (open_.join(unexplained.select("sign").distinct(), "sign", "left_semi")
            .groupBy("node").agg(F.collect_list("sign").alias("signs"), F.collect_list("at").alias("at")))

    @F.pandas_udf("array<long>")
    def keys(items: pd.Series, signs: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series([context_keys(np.frombuffer(i, np.uint32), s.astype(np.int64).view(np.uint64), a, least)
                          for i, s, a in zip(items, signs, at, strict=True)])

    around = stored(left.join(items, "node").select(
        "node", F.explode(keys("items", "signs", "at")).alias("key")), "surroundings")
    passages = passages.unionAll(_verified(
        _met(around, [F.min, F.max]).join(pairs, ["a", "b"], "left_anti"), items, least))
    whole = nodes.where("copies > 1").join(texts.select("same", "n_grams").distinct(), "same").select(
        F.col("node"), F.lit(0).alias("start"), F.col("n_grams").alias("end"), F.col("node").alias("other"))
    # overlapping passages of a text become one
    before = Window.partitionBy("node").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("node").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    merged = (passages.unionAll(whole).distinct()
              .withColumn("_new", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)))
              .withColumn("_run", F.sum(F.col("_new").cast("int")).over(until))
              .groupBy("node", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                           F.min("other").alias("other_id")))
    return (texts.join(nodes.select("same", "node"), "same").join(merged, "node")
            .select("doc_id", "start", (F.col("end") + GRAM - 1).alias("end"), "other_id"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
