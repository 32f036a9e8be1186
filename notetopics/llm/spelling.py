"""Grouping of spelling variants: words one edit apart, each led to its most frequent form.

The vocabulary is sorted and cut into blocks. A word is compared with a block by
scanning its sorted list: the banded rows of the edit matrix that belong to the
prefix a word shares with its predecessor are kept, and a whole run of words is
skipped once their shared prefix needs more than one edit.

Two words one edit apart share at least half of the shorter one before the edit or
after it. So the words are also sorted backwards, and each word visits, in either
list, only the few blocks that hold words with its own first or last half.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notetopics.session import discard, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words are this long at least and occur this often.
MIN_LENGTH, MIN_COUNT = 6, 5
#: A form must be this many times as frequent as the word it stands for.
FORM_RATIO = 5
#: Words of one block of a sorted list.
BLOCK = 10_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
LAST = "\U0010FFFF"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on(counts: Counter) -> Iterator[pa.RecordBatch]:
        if counts:
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()),
                                              "n": pa.array(counts.values(), pa.int64())})

    counts: Counter = Counter()
    for batch in batches:
        for text in batch[0]:
            # Only A-Z change, as bytes know no other letters.
            lower = (text.as_py() or "").encode().lower().decode()
            counts.update(w for w in LETTERS.findall(lower) if len(w) >= MIN_LENGTH)
            if len(counts) > HELD_WORDS:
                yield from passed_on(counts)
                counts = Counter()
    yield from passed_on(counts)


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A-Z in lower case, that are long and frequent."""
    return (docs.select(F.col("text").cast("string")).mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def _shared(a: str, b: str) -> int:
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def _next_row(row: tuple, q: str, depth: int, letter: str) -> tuple:
    """The banded row after one more letter of a listed word.

    A row holds the edits between the first ``depth`` letters of the listed word and
    the first depth - 1, depth and depth + 1 letters of ``q``; 2 stands for more.
    """
    left, here, right = row
    a = min(here + 1, left + (q[depth - 1:depth] != letter) if depth else 2)
    b = min(a + 1, here + (q[depth:depth + 1] != letter), right + 1) if depth < len(q) else 2
    c = min(b + 1, right + (q[depth + 1:depth + 2] != letter)) if depth + 1 < len(q) else 2
    return min(a, 2), min(b, 2), min(c, 2)


def near_in_list(q: str, keys: list[str], shared: list[int], start: int, end: int,
                 same: int) -> Iterator[int]:
    """Positions in ``keys[start:end]`` of words exactly one edit from ``q``.

    ``keys`` is sorted, ``shared[i]`` the length of the prefix of ``keys[i]`` and its
    predecessor. All words between ``start`` and ``end`` begin with the first ``same``
    letters of ``q``.
    """
    rows = [(1, 0, 1)]  # rows[i] belongs to depth same + i
    i, known = start, same
    while i < end:
        word = keys[i]
        del rows[known - same + 1:]
        depth, row = known, rows[-1]
        while depth < len(word):
            row = _next_row(row, q, depth, word[depth])
            depth += 1
            rows.append(row)
            if min(row) > 1:
                break
        else:
            if abs(len(q) - len(word)) <= 1 and row[len(q) - len(word) + 1] == 1:
                yield i
        # Where a prefix is too far, so is every word that shares it.
        too_far = min(row) > 1
        i += 1
        while too_far and i < end and shared[i] >= depth:
            i += 1
        known = min(depth, shared[i]) if i < end else 0
        if i < end and known < same:
            known = same


def _half(word: str) -> str:
    return word[:len(word) // 2]


def _within_reach(q: str, prefix: str) -> bool:
    """Whether a word that begins with ``prefix`` can be one edit from ``q``."""
    row = (2, 0, 1)
    for depth, letter in enumerate(prefix):
        row = _next_row(row, q, depth, letter)
    return min(row) <= 1


def _placed(blocks: list[tuple[str, str, int]]):
    """A function that sends each word to its block and to others with words near it.

    Those hold words with the same half, and their common prefix needs one edit at most.
    """
    firsts, lasts = [b[0] for b in blocks], [b[1] for b in blocks]
    common = [a[:_shared(a, b)] for a, b, _ in blocks]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, word, n, block in zip(batch["key"], batch["word"], batch["n"], batch["block"]):
                out.append((block, key, word, n, True))
                half = key[0] + _half(key[1:])
                for i in range(bisect_left(lasts, half), bisect_right(firsts, half + LAST)):
                    if blocks[i][2] != block and _within_reach(key, common[i]):
                        out.append((blocks[i][2], key, word, n, False))
            yield pd.DataFrame(out, columns=["block", "key", "word", "n", "listed"])

    return place


def _scan(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of all words sent to a block: their number and the most frequent one."""
    listed = rows[rows["listed"]].sort_values("key")
    keys, words, counts = (listed[c].tolist() for c in ("key", "word", "n"))
    shared = [0] + [_shared(a, b) for a, b in zip(keys, keys[1:])]
    out = []
    for key, word in zip(rows["key"], rows["word"]):
        half = key[0] + _half(key[1:])
        start, end = bisect_left(keys, half), bisect_left(keys, half + LAST)
        near = [(-counts[i], words[i]) for i in near_in_list(key, keys, shared, start, end, len(half))]
        if key[0] == BACKWARD:  # pairs that also share their first half are in the other list
            near = [x for x in near if not x[1].startswith(_half(word))]
        if near:
            n, form = min(near)
            out.append((word, len(near), -n, form))
    return pd.DataFrame(out, columns=["word", "n_near", "form_n", "form"])


FORWARD, BACKWARD = "f", "b"


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` of each word with others exactly one edit away.

    ``form`` is the most frequent of them, the first in code-point order among equals.
    """
    both = F.array(F.struct(F.concat(F.lit(FORWARD), "word").alias("key")),
                   F.struct(F.concat(F.lit(BACKWARD), F.reverse("word")).alias("key")))
    keys = vocabulary.select("word", "n", F.inline(both))
    parts = 2 * vocabulary.count() // BLOCK + 1
    lists = stored(keys.repartitionByRange(parts, "key").sortWithinPartitions("key").withColumn(
        "block", F.spark_partition_id()), "sorted-words")
    # One row for every BLOCK words reaches the driver.
    blocks = [tuple(r) for r in lists.groupBy("block").agg(F.min("key"), F.max("key")).select(
        "min(key)", "max(key)", "block").orderBy("min(key)").collect()]
    sent = lists.mapInPandas(_placed(blocks), "block int, key string, word string, n long, listed boolean")
    found = sent.groupBy("block").applyInPandas(_scan, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word on the way from form to form, for ``word, form`` rows.

    Each round replaces a word's target by its target's target, so the way that is
    covered doubles. Counts grow along a way, so none leads back.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "ways")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "ways")
        discard(ways)
        ways = longer
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the texts.

    A word's form is its most frequent neighbour at one edit, if that is at least
    ``FORM_RATIO`` times as frequent, else null; its root is where the forms lead.
    Null and empty texts have no words. Only the column ``text`` is read.
    """
    vocabulary = stored(frequent_words(docs), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    leads = F.col("form_n") >= FORM_RATIO * F.col("n")
    judged = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(leads, F.col("form")).alias("form"),
                                F.when(leads, F.col("form_n")).alias("form_n")), "near-words")
    return judged.join(roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
