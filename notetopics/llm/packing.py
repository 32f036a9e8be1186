"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized in parallel and cut into pieces that fit a sequence.
Only the histogram of piece lengths, which has at most ``capacity`` rows at any
corpus size, reaches the driver. A linear grouping scheme plans the sequences
there: large lengths are sorted into groups of equal cardinality and rounded up
to the largest of their group, configurations of these few sizes are chosen to
fill a sequence, the actual lengths take the rounded places, and small lengths
go by best fit into what stays free. The plan says which ranks of each length go
where, so every piece finds its place with one join on its length.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter, deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetopics.session import stored
from notetopics.sources.tables import read_table

#: Pre-tokenization pattern of the byte-level BPE vocabulary.
PIECE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: A space beside other white space.
SPACE_RUN = re.compile(r" \s|\s ")
#: Words whose ids a Python worker remembers at most.
CACHED_WORDS = 400_000
SLOTS = "length int, rank_from long, rank_to long, first_sequence long, place int"


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str):
    """A tiktoken encoder with the ids of a byte-level BPE ``tokenizer.json``.

    The file writes each byte as a visible character; ids follow merge order, so
    they serve as merge ranks.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=PIECE_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=2)
def _word_cache(tokenizer_file: str) -> dict[str, bytes]:
    return {}


def encode_text(text: str, tokenizer_file: str) -> bytes:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers.

    A single space between two visible characters always starts a new
    pre-token. Texts with no other spaces are therefore encoded word by word,
    with the ids of frequent words looked up.
    """
    if not text or text[0] == " " or text[-1] == " " or SPACE_RUN.search(text):
        return _encode(text, tokenizer_file)
    known = _word_cache(tokenizer_file)
    first, *words = text.split(" ")
    found = list(map(known.get, words))
    for i, ids in enumerate(found):
        if ids is None:
            found[i] = ids = _encode(" " + words[i], tokenizer_file)
            if len(known) < CACHED_WORDS and len(words[i]) < 40:
                known[words[i]] = ids
    return _encode(first, tokenizer_file) + b"".join(found)


def _encode(part: str, tokenizer_file: str) -> bytes:
    ids = load_encoder(tokenizer_file).encode(part, allowed_special="all")
    return np.asarray(ids, dtype="<u4").tobytes()


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024,
                  end_id: int = 2) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document.

    A document is its token ids and ``end_id``. Only longer ones are cut; the
    first piece takes the remainder, all others are full. Returns doc_id,
    piece, start (tokens of the document before it), length and ids (binary,
    little-endian unsigned 32-bit). A null or empty text is one piece holding
    ``end_id``; repeated rows are packed as often as they come; other columns
    of ``docs`` are ignored.
    """
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode_text(text.as_py() or "", tokenizer_file) + end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, n, capacity)]):
                    stop = first if piece == 0 else start + capacity
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                if len(rows) >= 4000:
                    yield _pieces(rows)
                    rows = []
            yield _pieces(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length int, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
        names=["doc_id", "piece", "start", "length", "ids"])


def _configurations(groups: list[tuple[int, int]], capacity: int):
    """Ways to fill sequences from few sizes: yields (times used, group indexes).

    ``groups`` holds (rounded size, count). The largest size left is completed
    to the fullest sequence that the sizes left can make, and that
    configuration is used as often as their counts allow.
    """
    left = [n for _, n in groups]
    sizes = [s for s, _ in groups]
    mask = (1 << (capacity + 1)) - 1
    for top in range(len(groups)):
        while left[top]:
            open_groups = [j for j in range(top, len(groups)) if left[j]]
            chosen, free = [top], capacity - sizes[top]
            # sums[k]: bit s is set where k more sizes add up to s
            sums = [1]
            while sizes[open_groups[-1]] * len(sums) <= free:
                reach = 0
                for j in open_groups:
                    reach |= sums[-1] << sizes[j]
                sums.append(reach & mask & ((1 << (free + 1)) - 1))
            best = max(range(len(sums)), key=lambda k: sums[k].bit_length())
            target = sums[best].bit_length() - 1
            for k in range(best, 0, -1):
                j = next(j for j in open_groups
                         if sizes[j] <= target and sums[k - 1] >> (target - sizes[j]) & 1)
                chosen.append(j)
                target -= sizes[j]
            need = Counter(chosen)
            while any(left[j] < n for j, n in need.items()):
                short = next(j for j, n in need.items() if left[j] < n)
                need[short] = left[short]
            times = min(left[j] // n for j, n in need.items())
            for j, n in need.items():
                left[j] -= n * times
            yield times, sorted(need.elements())


def plan_sequences(histogram: dict[int, int], capacity: int = 1024, groups: int = 160,
                   small: int | None = None) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Returns slots (length, first rank, rank after the last, first sequence,
    offset): the pieces of that length with these ranks go to consecutive
    sequences, at the same offset. Lengths up to ``small`` (an eighth of the
    capacity by default) are placed last.
    """
    small = capacity // 8 if small is None else small
    large = sorted((s for s in histogram if s > small), reverse=True)
    each = max(1, -(-sum(histogram[s] for s in large) // groups))
    rounded, queues = [], []
    room = 0
    for s in large:
        n = histogram[s]
        while n:
            if not room:
                rounded.append([s, 0])
                queues.append(deque())
                room = each
            take = min(n, room)
            rounded[-1][1] += take
            queues[-1].append([s, take])
            n, room = n - take, room - take
    runs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(n: int, lengths: tuple[int, ...]) -> None:
        free = capacity - sum(lengths)
        runs.setdefault(free, []).append((n, lengths))

    for times, chosen in _configurations([tuple(r) for r in rounded], capacity):
        need = Counter(chosen)
        while times:
            # as many sequences as the same actual lengths can fill
            n = min(times, *(max(1, queues[j][0][1] // m) for j, m in need.items()))
            lengths = []
            for j, m in need.items():
                for _ in range(m):
                    head = queues[j][0]
                    lengths.append(head[0])
                    head[1] -= n
                    if not head[1]:
                        queues[j].popleft()
            put(n, tuple(lengths))
            times -= n
    for s in sorted((s for s in histogram if s <= small), reverse=True):
        n = histogram[s]
        while n:
            fitting = [g for g, r in runs.items() if g >= s and r]
            if not fitting:
                per = min(n, capacity // s)
                put(n // per, (s,) * per)
                n -= n // per * per
                continue
            gap = min(fitting)
            count, lengths = runs[gap].pop()
            per = min(gap // s, n)
            used = min(count, n // per)
            if used < count:
                runs[gap].append((count - used, lengths))
            put(used, lengths + (s,) * per)
            n -= used * per
    slots, next_rank, sequence = [], Counter(), 0
    for count, lengths in (r for rs in runs.values() for r in rs):
        place = 0
        for s in lengths:
            slots.append((s, next_rank[s], next_rank[s] + count, sequence, place))
            next_rank[s] += count
            place += s
        sequence += count
    return slots


def fewest_sequences(histogram: dict[int, int], capacity: int = 1024) -> list[tuple[int, ...]]:
    """The plan of :func:`plan_sequences` that needs the fewest sequences.

    Finer groups round less but leave more sequences of their own kind, so a few
    settings are tried; all work on the histogram alone. The last one has no
    large lengths, which is best fit in falling order.
    """
    plans = [plan_sequences(histogram, capacity, groups, small)
             for groups, small in ((2000, capacity // 4), (5000, capacity // 4), (1, capacity))]
    return min(plans, key=lambda slots: max((s[3] + s[2] - s[1] for s in slots), default=0))


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with a sequence_id and an offset in that sequence.

    Needs doc_id, piece and length (1 to ``capacity``); all other columns are
    kept. Sequences are filled from offset 0 without gaps. Ranks within a length
    are counted per shard first, so a length that most pieces have is still
    numbered by many tasks.
    """
    spark = pieces.sparkSession
    shards = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = stored(pieces, "pieces")
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("_shard")
    counts = pieces.groupBy("length", shard).agg(F.count("*").alias("_n"))
    histogram = {r.length: r.n for r in
                 counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(fewest_sequences(histogram, capacity), SLOTS)
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select("length", "_shard",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("_shard", shard)
              .withColumn("_row", F.row_number().over(within))
              .join(F.broadcast(starts), ["length", "_shard"])  # capacity x shards rows
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1))
    slot = F.broadcast(slots.withColumnRenamed("length", "_length"))
    return (ranked.join(slot, (F.col("length") == F.col("_length"))
                        & (F.col("_rank") >= F.col("rank_from"))
                        & (F.col("_rank") < F.col("rank_to")))
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.col("_rank") - F.col("rank_from"))
                    .alias("sequence_id"),
                    F.col("place").cast("long").alias("offset")))


def packed_documents(spark: SparkSession, docs: DataFrame,
                     tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_documents(docs, tokenizer_file)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        "sequence_id", "offset")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_documents(spark, read_table(spark, data_dir, "documents"))
