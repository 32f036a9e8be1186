"""Exact Jaccard similarity join of documents as sets of word n-grams.

The universe of hashed n-grams is cut into segments, more of them the larger the
sets of a size band are. Two similar sets differ in few elements, so by the
pigeonhole principle they agree on whole segments, and equal segments find the
candidates. There are some spare segments beyond what the difference could touch, so
similar sets agree on several. This pays for leaving out each set's costliest
segments, those that most documents have too, in one order for all sets: of the
segments that two similar sets share, the rarest stays in both. How many are spare
follows from a set's own size and the largest partner it may have. Small sets
differ in one element at most; they find each other through their neighbourhood of
one deletion. Candidates are verified on whole sets, after a bitmap of each set has
ruled out the pairs that differ too much at first sight.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetopics.llm.components import components, sized_broadcast
from notetopics.session import discard, stored
from notetopics.sources.tables import read_table

#: Spare segments of a band: at least these, or this part of the difference.
SPARE, SPARE_PART = 3, 5
BAND_RATIO = 1.25
#: Sets of either side that are compared in one task at a time, about.
BLOCK = 2000
#: Sets with most copies, which are joined without sending the copies to one task.
OFTEN_COPIED = 1000
#: Longs of a set's bitmap.
BITMAP = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(words: list[bytes], n: int) -> np.ndarray:
    """64-bit hashes of all runs of ``n`` words, in order; one for a shorter sequence."""
    if not words:
        return np.zeros(0, np.uint64)
    size = min(n, len(words))
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * MIX + h[i:len(h) - size + 1 + i]
    return _mixed(out)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Distinct hashes of a text's word n-grams, sorted; A-Z count as lower case."""
    return np.unique(shingle_hashes((text or "").encode().lower().split(), n))


def bitmap(s: np.ndarray) -> np.ndarray:
    """``BITMAP`` longs in which every element of a set flips one bit.

    The bitmaps of two sets differ in no more bits than the sets do in elements.
    """
    odd = np.bincount((s % np.uint64(64 * BITMAP)).astype(int), minlength=64 * BITMAP) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and bitmaps of sets ``a`` and ``b`` allow them to be similar; never wrongly no."""
    a, b = F.col("a_size"), F.col("b_size")
    bits = sum(F.bit_count(F.col(f"a_bits{i}").bitwiseXOR(F.col(f"b_bits{i}"))) for i in range(BITMAP))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (
        (100 + percent) * bits <= (100 - percent) * (a + b))


def _side(rows: DataFrame, side: str) -> DataFrame:
    """``rows`` with the node named ``side`` and the other columns marked with it."""
    return rows.select([F.col(c).alias(side if c == "node" else f"{side}_{c}") for c in rows.columns])


def difference(sizes: int, percent: int) -> int:
    """Most elements in which two similar sets with ``sizes`` elements in all differ."""
    return (100 - percent) * sizes // (100 + percent)


@lru_cache(maxsize=4)
def bands(percent: int) -> tuple[int, np.ndarray]:
    """The largest size where sets differ in one element at most; upper ends of the bands above."""
    small = max(n for n in range(1, 500) if difference(2 * n, percent) <= 1)
    ends = [small]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND_RATIO)))
    return small, np.array(ends[1:])


def _segments(s: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Signatures of a set's segments in every band it may find a partner in.

    Two similar sets meet in the band of the larger one. Returns the signatures, their
    room (a similar set has more than that many of them too), their band, and
    whether it is the set's own.
    """
    _, ends = bands(percent)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(s), dtype=np.uint64)])
    largest = len(s) * 100 // percent
    first, last = np.searchsorted(ends, [len(s), largest])
    found, rooms, bands_ = [], [], []
    for band in range(first, last + 1):
        end = int(ends[band])
        most = difference(2 * end, percent)
        m = most + 1 + max(SPARE, most // SPARE_PART)
        edges = (np.arange(1, m, dtype=np.float64) * (2.0**64 / m)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(s, edges), [len(s)]])
        spare = m - 1 - difference(len(s) + min(end, largest), percent)
        names = np.arange(m, dtype=np.uint64) + np.uint64((band + 1) << 32)
        found.append(_mixed(total[cuts[1:]] - total[cuts[:-1]] + _mixed(names * MIX)))
        rooms.append(np.full(m, spare))
        bands_.append(np.full(m, band))
    band = np.concatenate(bands_)
    return np.concatenate(found), np.concatenate(rooms), band, band == first


def document_sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles and a 64-bit hash of the set, for every row of ``docs``."""
    def build(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), n) for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "same": pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets],
                                 pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        build, "doc_id long, n_shingles long, same long")


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """sign, same, room, kind and own of all segments and small sets.

    The kind is the band of a segment, -1 for a whole small set, or -2 for one less an element.
    """
    small, _ = bands(percent)

    def build(batches):
        done: set[int] = set()
        for batch in batches:
            out = []
            for text in batch.column(0):
                s = shingle_set(text.as_py(), n)
                same = xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63)
                if not len(s) or same in done:  # copies have the same signatures
                    continue
                if len(done) < 200_000:
                    done.add(same)
                if len(s) <= small:
                    whole = _mixed(s).sum(dtype=np.uint64)
                    near = 100 * (len(s) - 1) >= percent * len(s)  # less one element is similar
                    less = whole - _mixed(s) if near else s[:0]
                    out.append((same, np.append(whole, less), np.zeros(len(less) + 1, int),
                                np.append(-1, np.full(len(less), -2)), np.ones(len(less) + 1, bool)))
                if len(s) * 100 // percent > small:
                    out.append((same, *_segments(s, percent)))
                if sum(len(x[1]) for x in out) > 200_000:
                    yield _signed(out)
                    out = []
            if out:
                yield _signed(out)

    return docs.select(F.col("text").cast("string")).mapInArrow(
        build, "sign long, same long, room int, kind int, own boolean")


def _signed(out: list[tuple]) -> pa.RecordBatch:
    same, signs, rooms, kinds, own = zip(*out, strict=True)
    counts = [len(x) for x in signs]
    return pa.RecordBatch.from_pydict({
        "sign": pa.array(np.concatenate(signs).view(np.int64)),
        "same": pa.array(np.repeat(np.array(same, np.int64), counts)),
        "room": pa.array(np.concatenate(rooms).astype(np.int32)),
        "kind": pa.array(np.concatenate(kinds).astype(np.int32)),
        "own": pa.array(np.concatenate(own))})


def _rarest(shared: DataFrame) -> DataFrame:
    """The segments of each set without the ``room`` most frequent ones of a band.

    Nothing stays of a set that shares too few segments to have a partner.
    """
    costliest = Window.partitionBy("node", "kind").orderBy(F.col("often").desc(), "sign")
    return (shared.withColumn("_rank", F.row_number().over(costliest))
            .where(F.col("_rank") > F.col("room")).drop("_rank", "often", "room"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``sets`` (node, size, bitmap, items, block) are similar enough.

    Pairs are checked in blocks of sets, so a set that has many partners is sent to
    their block once and not with every pair.
    """
    def check(pairs: pd.DataFrame, sides: pd.DataFrame) -> pd.DataFrame:
        of = {n: np.frombuffer(x, np.uint64) for n, x in zip(sides["node"], sides["items"], strict=True)}
        keep = []
        for a, b in zip(pairs["a"], pairs["b"], strict=True):
            x, y = of[a], of[b]
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        return pairs.loc[keep, ["a", "b"]]

    where = sets.drop("items")
    pairs = (pairs.join(_side(where, "a"), "a").join(_side(where, "b"), "b")
             .where(_may_be_similar(percent)).select("a", "b", "a_block", "b_block"))
    cell = ["a_block", "b_block"]
    sides = (pairs.select(*cell, F.col("a").alias("node"))
             .union(pairs.select(*cell, F.col("b"))).distinct().toDF("_i", "_j", "node")
             .join(sets.select("node", "items"), "node"))
    return (pairs.groupBy(*cell).cogroup(sides.groupBy("_i", "_j"))
            .applyInPandas(check, "a long, b long"))


def _blocks(members: DataFrame) -> DataFrame:
    """node and block: sets that share segments go to one block, unless they are very many."""
    low = members.withColumn("_low", F.min("node").over(Window.partitionBy("sign")))
    home = stored(low.groupBy("node").agg(F.min("_low").alias("home")), "homes")
    size = home.groupBy("home").agg((1 + F.floor(F.count("*") / BLOCK)).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return home.join(size, "home").select(
        "node", F.pmod(F.xxhash64("home", part), F.lit(1 + 4 * home.count() // BLOCK)).alias("block"))


def _linked(members: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """node and component after all links among members of a common bucket are known.

    Members of a bucket are compared with one of them, a new one each round, and
    those already connected never again: large groups of near copies connect in a
    few rounds without comparing all pairs. When few pairs are left open, or two rounds
    in a row connect hardly any members, all pairs left are compared.
    """
    turn, idle, before = 0, 0, 0
    tried = None
    while True:
        labels = components(links)
        open_ = (members.join(labels, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")))
        per = open_.groupBy("sign", "component").agg(F.count("*").alias("n"))
        left = per.groupBy("sign").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"))
        left = left.where("n * n > nn")
        open_ = stored(open_.join(left.select("sign"), "sign"), "open")
        size = left.agg(F.coalesce(F.sum((F.col("n") * F.col("n") - F.col("nn")) / 2), F.lit(0.0)),
                        F.coalesce(F.sum("n"), F.lit(0))).first()
        if not size[0]:
            return labels
        idle = idle + 1 if turn and size[1] > 0.95 * before else 0
        before = size[1]
        last = turn and size[0] <= 20 * size[1] or idle == 2 or turn >= 5
        if last:
            known = open_.join(sets.drop("items", "block"), "node")
            x, y = (_side(known, side) for side in "ab")
            pairs = (x.join(y, (F.col("a_sign") == F.col("b_sign")) & (F.col("a_kind") == F.col("b_kind"))
                            & (F.col("a") < F.col("b")) & (F.col("a_component") != F.col("b_component"))
                            & (F.col("a_own") | F.col("b_own")) & _may_be_similar(percent)))
        else:
            order = Window.partitionBy("sign").orderBy(F.xxhash64("node", F.lit(turn)))
            pivot = (open_.withColumn("_n", F.row_number().over(order)).where("_n = 1")
                     .select("sign", F.col("node").alias("a"), F.col("component").alias("ca")))
            pairs = open_.join(pivot, "sign").where("component != ca").select(
                F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
        pairs = pairs.select("a", "b").distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        links = stored(links.union(similar_pairs(pairs, sets, percent)), "similar")
        discard(open_)
        if last:
            return components(links)
        tried, turn = pairs if tried is None else tried.union(pairs), turn + 1


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each row of ``docs`` belongs to.

    A document is the set of its distinct word ``n``-grams; shorter ones are one
    gram. Two are linked if 100 * intersection >= ``percent`` * union. Returns
    doc_id, n_shingles and component_id, the smallest doc_id reachable over links. Null,
    empty and blank texts have no grams and no links, so they stay alone.
    Repeated rows are linked copies; rows without a doc_id take part, but only
    name a group if none of it has one. Columns but doc_id and text are ignored.
    """
    rows = stored(document_sets(docs, n), "sets")
    # equal sets are one node, named by its smallest document
    nodes = rows.where("n_shingles > 0").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")).where("node is not null")
    signs = _signatures(docs, n, percent)
    group = Window.partitionBy("sign")
    met = (F.min("same").over(group) != F.max("same").over(group)) & F.max("own").over(group)
    shared = stored(signs.select("*", met.alias("_met"), F.count("*").over(group).alias("often"))
                    .where("_met").drop("_met").distinct()
                    .join(nodes.select("same", "node"), "same").drop("same"), "shared")
    members = stored(_rarest(shared.where("kind >= 0")), "members")
    whole = shared.where("kind = -1").select("sign", F.col("node").alias("a"))
    links = stored(whole.join(shared.where("kind = -2").select("sign", F.col("node").alias("b")), "sign")
                   .select("a", "b").distinct(), "deletions")
    needed = stored(members.select(F.col("node").alias("doc_id")).distinct(), "needed")

    bits = [f"bits{i}" for i in range(BITMAP)]

    @F.pandas_udf(f"items binary, size long, {', '.join(f'{b} long' for b in bits)}")
    def compared(texts: pd.Series) -> pd.DataFrame:
        found = [shingle_set(t, n) for t in texts]
        maps = np.array([bitmap(s) for s in found], np.int64).reshape(-1, BITMAP)
        return pd.DataFrame({"items": [s.tobytes() for s in found], "size": [len(s) for s in found]}
                            | {b: maps[:, i] for i, b in enumerate(bits)})

    sets = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .join(sized_broadcast(needed), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .select(F.col("doc_id").alias("node"), compared("text").alias("set"))
                  .select("node", "set.*")
                  .join(stored(_blocks(members), "blocks"), "node"), "items")
    discard(shared)
    labels = _linked(members, sets, links, percent)
    discard(members, sets)
    named = stored(nodes.join(labels, "node", "left").select(
        "same", "copies", F.coalesce("component", "node").alias("component_id")), "named")
    # All copies of a text have one key; those of the most copied texts stay where they are.
    hot = F.broadcast(named.orderBy(F.col("copies").desc(), "same").limit(OFTEN_COPIED)
                      .select("same", F.col("component_id").alias("hot_id")))
    judged = rows.join(hot, "same", "left")
    settled = F.col("hot_id").isNotNull() | (F.col("n_shingles") == 0)
    rest = judged.where(~settled).join(named.select("same", "component_id"), "same", "left")
    return judged.where(settled).select(
        "doc_id", "n_shingles", F.coalesce("hot_id", "doc_id").alias("component_id")).union(
        rest.select("doc_id", "n_shingles", "component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents at least 85 percent alike in their word 4-grams."""
    return similar_documents(read_table(spark, data_dir, "documents"), n=4, percent=85)
