"""Fill-in-the-middle texts by displacement scatter.

A text is cut into prefix, middle and suffix, and the parts are written in another
order behind marks, so that a model learns to fill gaps. A task works on the bytes of
many texts at once: every part moves as a whole, so the shifts of all bytes are the
running sum of an array that holds a difference at the start of each part. One
scatter by these shifts writes all outputs. To restore texts, the marks are found in
the outputs, the same shifts follow from them, and one gather reads the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetopics.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
#: Share of texts that are rearranged, and of those that begin with the suffix, in percent.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Text bytes that a task works on at once; a longer text is worked on alone.
CHUNK = 8 << 20
PLAIN, PSM, SPM = 0, 1, 2
FORMS = np.array(["plain", "psm", "spm"])
#: Parts in the order of each form: 0 is the prefix, 1 the middle, 2 the suffix.
ORDERS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}
COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and where each text starts and the last ends."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def _marks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of all marks that stand within one text."""
    if len(data) < MARK:
        return np.zeros(0, np.int64)
    kinds = np.isin(data[1:-1], np.frombuffer(PREFIX[1:2] + SUFFIX[1:2] + MIDDLE[1:2], np.uint8))
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & kinds & (data[2:] == PREFIX[2]))
    return at[at + MARK <= bounds[np.searchsorted(bounds, at, side="right")]]


def _per_text(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many positions lie in each text."""
    return np.diff(np.searchsorted(positions, bounds))


def _shifts(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of every byte, from each part's start and shift in order of start.

    Empty parts start where the next one does, so differences add up there.
    """
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:-1])


def _moves(bounds: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where texts go: starts and shifts of all parts, bounds of the outputs, places of the marks.

    ``cuts`` holds where each text's middle and suffix start. Marks are (texts, 3) in
    the order of prefix, middle and suffix, -1 for texts that stay plain.
    """
    edges = np.column_stack([bounds[:-1], cuts, bounds[1:]])
    sizes = np.diff(edges, axis=1)
    moved = np.flatnonzero(form != PLAIN)
    out = np.concatenate([[0], np.cumsum(sizes.sum(1) + 3 * MARK * (form != PLAIN))])
    targets = np.column_stack([out[:-1], out[:-1] + sizes[:, 0], out[:-1] + sizes[:, :2].sum(1)])
    marks = np.full((len(form), 3), -1)
    for kind, order in ORDERS.items():
        rows = moved[form[moved] == kind]
        at = out[rows]
        for part in order:
            marks[rows, part] = at
            targets[rows, part] = at + MARK
            at = at + MARK + sizes[rows, part]
    return edges[:, :3].ravel(), (targets - edges[:, :3]).ravel(), out, marks


def rearrange(texts: pa.Array, draws: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Cut and rearrange texts; ``draws`` holds four numbers for each."""
    data, bounds = _bytes(texts)
    firsts = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of every code point
    before = np.searchsorted(firsts, bounds)
    n = np.diff(before)
    cut = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    form = np.where(draws[:, 3] % 100 < SUFFIX_FIRST, SPM, PSM)
    form[(n == 0) | (_per_text(_marks(data, bounds), bounds) > 0) | (draws[:, 2] % 100 >= REARRANGED)] = PLAIN
    cuts = np.append(firsts, len(data))[before[:-1, None] + cut]
    starts, shifts, out, marks = _moves(bounds, cuts, form)
    output = np.empty(out[-1], np.uint8)
    output[np.arange(len(data)) + _shifts(starts, shifts, len(data))] = data
    for part, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        at = marks[form != PLAIN, part]
        for i, byte in enumerate(mark):
            output[at + i] = byte
    return {"n": n, "form": form, "prefix_chars": cut[:, 0], "middle_chars": cut[:, 1] - cut[:, 0],
            "output": _texts(output, out)}


def restore(outputs: pa.Array, form: np.ndarray) -> pa.Array:
    """The original texts, from the outputs and their forms alone."""
    data, out = _bytes(outputs)
    found = _marks(data, out)
    first = np.searchsorted(found, out[:-1])
    sizes = np.diff(out)
    cuts = np.zeros((len(form), 2), np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes - 3 * MARK * (form != PLAIN))])
    for kind, order in ORDERS.items():
        rows = np.flatnonzero(form == kind)
        at = np.column_stack([found[first[rows, None] + np.arange(3)], out[rows + 1]])
        parts = np.empty((len(rows), 3), np.int64)
        parts[:, order] = np.diff(at, axis=1) - MARK
        cuts[rows] = bounds[rows, None] + np.cumsum(parts[:, :2], axis=1)
    plain = form == PLAIN
    cuts[plain] = bounds[1:][plain, None]
    starts, shifts, _, _ = _moves(bounds, cuts, form)
    size = int(bounds[-1])
    return _texts(data[np.arange(size) + _shifts(starts, shifts, size)], bounds)


def _chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``CHUNK`` text bytes, or one row."""
    ends = np.cumsum(pa.compute.binary_length(batch[column].fill_null("")).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        used = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, used + CHUNK, side="right")))
        yield batch.slice(at, end - at)
        at = end


def _draws(seed: int, ids: list) -> np.ndarray:
    """Four numbers of 32 bits for each id, the same on every run and machine."""
    raw = b"".join(sha256(f"{seed}:{i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(raw, ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``,
    where the text stays as it is: empty and null texts, texts that hold a mark
    already, and one in ten of the others; their part lengths are null. Lengths count
    code points. The cuts depend on the seed and the id alone, so rows with equal
    ids are cut by the same numbers; null is an id like any other.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _chunks(batch, "text"):
                made = rearrange(rows["text"], _draws(seed, rows["doc_id"].to_pylist()))
                plain = made["form"] == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(made["n"]), pa.array(FORMS[made["form"]]),
                     pa.array(made["prefix_chars"], mask=plain), pa.array(made["middle_chars"], mask=plain),
                     made["output"]],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(write, COLUMNS)


def with_restored(outputs: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, to the result of :func:`fill_in_middle`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _chunks(batch, "output"):
                names = rows["form"].to_numpy(zero_copy_only=False)
                form = (names == FORMS[PSM]) * PSM + (names == FORMS[SPM]) * SPM
                yield pa.RecordBatch.from_arrays([*rows.columns, restore(rows["output"], form)],
                                                 names=[*rows.schema.names, "restored"])

    return outputs.mapInArrow(read, f"{COLUMNS}, restored string")


def document_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts, form and digests of every document's output and of the text restored from it."""
    made = with_restored(fill_in_middle(read_table(spark, data_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
