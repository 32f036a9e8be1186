"""Language-model scoring by context-tree weighting over bytes.

The next byte is read bit by bit. Each context of up to ``DEPTH`` bytes that the
training texts hold is a node with a Krichevsky-Trofimov estimate for every bit,
and context-tree weighting mixes the estimates of all depths by how well each
explains the training texts. The tree is a table with a row per context and bit,
so it grows with the corpus and no task or driver ever holds it. Texts are scored in
blocks: each block looks up its distinct byte sequences once. Tables that grow with the
corpus are joined by a sorted shuffle: their files pack so well that Spark would take
millions of rows for few enough to send through the driver. Word counts for the
unigram score are exact: frequent words, whose number a share bounds, go to the
tasks, and all others are joined.
"""

from __future__ import annotations

from collections import Counter
from math import log, log10, pi

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetopics.session import discard, stored
from notetopics.sources.tables import read_table

#: Bytes of the longest contexts, 6 at most. One more makes about three times as many rows.
DEPTH = 5
#: A byte that UTF-8 never uses ends every text and fills the context before it.
END = 0xFF
#: Share of the training tokens from which on a word's count goes to every task.
WORD_SHARE = 1e-6
#: Bytes that are scored at a time, and those that look up their sequences together.
CHUNK = 4 << 20
BLOCK = 32 << 20
PARTS = {"block": pa.int64(), "row": pa.int64(), "doc_id": pa.int64(), "text": pa.binary(),
         "word": pa.binary(), "gram": pa.int64(), "n": pa.int64()}
SCORED = ("row long, doc_id long, n_tokens long, common long, base double, score double, "
          "bytes long, rare array<binary>")


def text_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; white space is ASCII only."""
    return (text or "").encode().lower().split()


def _sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict after its context, as a number, and where each text starts.

    The end of a text is predicted too.
    """
    gap = bytes([END]) * DEPTH
    data = np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8)
    code = np.zeros(len(data) - DEPTH, dtype=np.int64)
    for i in range(DEPTH + 1):
        code = (code << 8) | data[i:len(data) - DEPTH + i]
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + DEPTH)[:-1]])
    real = np.ones(len(code), dtype=bool)
    for i in range(1, DEPTH):  # end bytes after the first one only fill the gap
        at = starts + sizes + i
        real[at[at < len(real)]] = False
    return code[real], np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their numbers."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.nonzero(np.diff(keys, prepend=keys[0] - 1))[0]
    return keys[first], np.add.reduceat(n[order], first)


def _finder(keys: np.ndarray):
    """A function that gives the places of numbers in the sorted ``keys``, which hold them all.

    Most are found by one look into a table of hashes; keys that share a slot are searched.
    """
    shift = np.uint64(64 - len(keys).bit_length() - 3)

    def slots(x: np.ndarray) -> np.ndarray:
        return (x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)

    table = np.zeros(1 << (64 - int(shift)), dtype=np.int32)
    table[slots(keys)] = np.arange(len(keys))

    def places(x: np.ndarray) -> np.ndarray:
        at = table[slots(x)]
        other = np.nonzero(keys[at] != x)[0]
        at[other] = np.searchsorted(keys, x[other])
        return at

    return places


def _chunks(batches):
    """Rows of the batches in groups of about ``CHUNK`` characters; texts come second."""
    for batch in batches:
        rows, size = [], 0
        for row in zip(*batch.columns, strict=True):
            rows.append([x.as_py() for x in row])
            size += len(rows[-1][1] or "")
            if size >= CHUNK:
                yield rows
                rows, size = [], 0
        if rows:
            yield rows


def _part(**columns) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], kind) if c in columns else pa.nulls(size, kind)
         for c, kind in PARTS.items()], names=list(PARTS))


def _counted(words: Counter):
    items = list(words.items())
    for at in range(0, len(items), 50_000):
        word, n = zip(*items[at:at + 50_000], strict=True)
        yield _part(word=word, n=n)


def _sequences_of(block: int, found: list[tuple]):
    grams, counts = _summed(*(np.concatenate(x) for x in zip(*found, strict=True)))
    for at in range(0, len(grams), 100_000):
        gram, n = grams[at:at + 100_000], counts[at:at + 100_000]
        yield _part(block=np.full(len(gram), block), gram=gram, n=n)


def _read(batches):
    """Texts as lower-cased words, in blocks, with their words and byte sequences.

    Counts are those in training texts; sequences that only others hold count 0.
    """
    words, found, size = Counter(), [], 0
    block = row = TaskContext.get().partitionId() << 40
    for rows in _chunks(batches):
        texts = [text_words(text) for _, text, _ in rows]
        for w, (_, _, train) in zip(texts, rows, strict=True):
            if train:
                words.update(w)
                words[b""] += 1  # the end of a text counts as a token
        joined = [b" ".join(w) for w in texts]
        yield _part(block=[block] * len(rows), row=range(row, row + len(rows)),
                    doc_id=[r[0] for r in rows], text=joined)
        row += len(rows)
        for training in (True, False):
            some = [t for t, r in zip(joined, rows, strict=True) if r[2] == training]
            if some:
                grams, n = np.unique(_sequences(some)[0], return_counts=True)
                found.append((grams, n * training))
        size += sum(map(len, joined))
        if size >= BLOCK:
            yield from _sequences_of(block, found)
            found, size, block = [], 0, block + 1
        if len(words) > 300_000:
            yield from _counted(words)
            words = Counter()
    yield from _counted(words)
    if found:
        yield from _sequences_of(block, found)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers (Stirling's series)."""
    z, low = x + 8, x.copy()
    for i in range(1, 8):
        low *= x + i
    return (z - 0.5) * np.log(z) - z + 0.918938533204672742 + 1 / (12 * z) - 1 / (360 * z**3) - np.log(low)


def _bits(gram: str) -> Column:
    """The eight bits of a sequence's last byte: node (context and bits before) and bit."""
    context = F.shiftleft(F.shiftright(gram, 8), 8)
    last = F.col(gram).bitwiseAND(255).bitwiseOR(256)
    return F.explode(F.array(*[F.struct(
        context.bitwiseOR(F.shiftright(last, 8 - i)).alias("node"),
        F.shiftright(last, 7 - i).bitwiseAND(1).alias("bit")) for i in range(8)]))


def _weigh(batches):
    """Weighted log probability of each node's bits, and the share its own estimate has in it.

    ``below`` is that of all longer contexts, null where there are none.
    """
    for batch in batches:
        zeros, ones = (batch.column(c).to_numpy() for c in ("zeros", "ones"))
        below = batch.column("below").to_numpy(zero_copy_only=False)
        own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - log(pi)
        own[zeros + ones == 0] = 0
        weighted = np.logaddexp(own, np.where(np.isnan(below), own, below)) - log(2)
        yield pa.RecordBatch.from_pydict({
            "node": batch.column("node"), "zeros": batch.column("zeros"), "ones": batch.column("ones"),
            "weighted": pa.array(weighted), "stay": pa.array(np.exp(own - log(2) - weighted))})


def sequence_scores(grams: DataFrame) -> DataFrame:
    """gram and score: log10 probability of each sequence's last byte after the others.

    ``grams`` has distinct sequences of ``DEPTH`` + 1 bytes as numbers and n, how often
    training texts hold them. A context that they never hold takes the
    mixture of the longest one they do; without any, all bytes are equally likely.
    """
    bits = grams.select("gram", "n", _bits("gram").alias("b")).select("gram", "n", "b.*")
    one = F.sum(F.col("n") * F.col("bit")).cast("double")
    level = bits.groupBy("node").agg(
        (F.sum("n").cast("double") - one).alias("zeros"), one.alias("ones"),
        F.lit(None).cast("double").alias("below"))
    levels = []
    for depth in range(DEPTH, -1, -1):  # from the longest contexts to the empty one
        levels.append(stored(level.mapInArrow(
            _weigh, "node long, zeros double, ones double, weighted double, stay double"), "contexts"))
        shorter = F.col("node").bitwiseAND((1 << 8 * depth) - 1)
        level = levels[-1].groupBy(shorter.alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("below"))
    # sure: what shorter contexts add to the probability of a one; left: the share of longer ones
    above = None
    for depth in range(DEPTH + 1):
        nodes = levels.pop()
        if above is None:
            both = nodes.select("*", F.lit(0.5).alias("last"), F.lit(0.0).alias("sure"),
                                F.lit(1.0).alias("left"))
        else:
            up = F.col("node").bitwiseAND((1 << 8 * depth) - 1)
            both = nodes.withColumn("up", up).join(above.withColumnRenamed("node", "up").hint("merge"), "up")
        mine = F.col("left") * (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        here = stored(both.select(
            "node", F.when(F.col("zeros") + F.col("ones") > 0, F.col("sure") + mine)
            .otherwise(F.col("last")).alias("last"), (F.col("sure") + mine * F.col("stay")).alias("sure"),
            (F.col("left") * (1 - F.col("stay"))).alias("left")), "mixtures")
        discard(nodes, *([] if above is None else [above]))
        above = here
    p = F.when(F.col("bit") == 1, F.col("last")).otherwise(1 - F.col("last"))
    scores = stored(bits.select("gram", "node", "bit")
                    .join(above.select("node", "last").hint("merge"), "node")
                    .groupBy("gram").agg(F.sum(F.log10(F.greatest(p, F.lit(1e-12)))).alias("score")),
                    "sequences")
    discard(above)
    return scores


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of all rows of ``docs`` by models of those where ``training`` holds.

    Returns doc_id, n_tokens, n_known (tokens that training texts hold), train_tokens,
    base_score (unigram), score (context tree) as log10 probabilities, and
    bits_per_byte of the latter. Texts are their lower-cased words with one
    space between and an end; null and empty texts are just an end. Repeated rows are
    scored one by one and other columns ignored. Without training texts all
    words are unknown and all bytes equally likely.
    """
    parts = stored(docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        F.coalesce(training, F.lit(False)).alias("train")).mapInArrow(
        _read, "block long, row long, doc_id long, text binary, word binary, gram long, n long"),
        "texts", "zstd")
    words = stored(parts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    whole = size.n + 0.1 * (size.v + 1)
    frequent = F.col("n") >= size.n * WORD_SHARE
    common = {bytes(r.word): log10((r.n + 0.1) / whole) for r in words.where(frequent).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(common)
    unseen = log10(0.1 / whole)
    grams = parts.where("gram is not null").select("block", "gram", "n")
    counts = stored(grams.groupBy("gram").agg(F.sum("n").alias("n")), "counts")
    known_grams = sequence_scores(counts)

    def score(texts: pa.Table, sequences: pa.Table) -> pa.Table:
        known = shared.value
        end = known.get(b"")
        grams, logs = (sequences.column(c).to_numpy() for c in ("gram", "score"))
        order = np.argsort(grams)
        grams, logs = grams[order], logs[order]
        places, out = _finder(grams), []
        columns = [texts.column(c).to_pylist() for c in ("row", "text", "doc_id")]
        rows = list(zip(*columns, strict=True))
        at = 0
        while at < len(rows):
            first, held = at, 0
            while at < len(rows) and held < CHUNK:
                held += len(rows[at][1])
                at += 1
            code, starts = _sequences([r[1] for r in rows[first:at]])
            sums = np.add.reduceat(logs[places(code)], starts)
            for (row, text, doc_id), total in zip(rows[first:at], sums.tolist(), strict=True):
                tokens = text.split()
                found = list(map(known.get, tokens))
                rare = [w for w, f in zip(tokens, found, strict=True) if f is None]
                base = sum(filter(None, found)) + unseen * len(rare)
                out.append((row, doc_id, len(tokens) + 1, len(tokens) - len(rare) + (end is not None),
                            base + (unseen if end is None else end), total, len(text) + 1, rare))
        kinds = [pa.int64()] * 4 + [pa.float64()] * 2 + [pa.int64(), pa.list_(pa.binary())]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                    names=[c.split()[0] for c in SCORED.split(", ")])

    texts = parts.where("text is not null").select("block", "row", "text", "doc_id")
    scored = stored(texts.groupBy("block").cogroup(
        grams.select(F.col("block").alias("of"), "gram").join(known_grams.hint("merge"), "gram")
        .groupBy("of"))
        .applyInArrow(score, SCORED), "scored")
    discard(parts, counts, known_grams)
    # every rare word has a small share of all tokens, so no key of this join is hot
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(words.where(~frequent).hint("merge"), "word")
            .groupBy("row").agg(F.count("*").alias("more"),
                                F.sum(F.log10((F.col("n") + 0.1) / 0.1)).alias("gain")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by id, never teaches."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0,
                          F.lit(False))
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
