"""The arithmetic of an EM update over batches of documents, with numpy.

Spark deals the documents to tasks and keeps their state. Here a batch of them,
each with its terms, counts and topic cells, becomes topic counts: per
document, or summed by term.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Topic cells that are worked on at once, and document-term pairs at most.
CELLS = 1_000_000
PAIRS = 100_000
#: Messages that are hashed at once, few enough to stay in the processor's cache.
MESSAGES = 16384

_MD5_SHIFTS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_MD5_ADDED = [np.uint32(int(abs(np.sin(i + 1.0)) * 2**32)) for i in range(64)]

#: Topic counts (k × pairs) of document-term pairs from their documents' ids, terms, counts,
#: the place of each pair's document, and the documents' state (k × documents, or None).
Weigher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]


def md5_heads(heads: np.ndarray, tails: np.ndarray, length: int) -> np.ndarray:
    """First four bytes, as a number, of the MD5 of every head with every tail (tails × heads).

    A message is a block of 16 little-endian numbers, of which ``length`` bytes, 55 at most,
    are text. ``heads`` holds the first numbers (numbers × heads) and ``tails`` all 16
    (tails × 16); where both have text, neither has the other's. All messages take each step
    of the hash together; the last three steps do not change these bytes.
    """
    words = dict(enumerate(heads))
    for i in np.nonzero(tails.any(0))[0].tolist():
        words[i] = tails[:, i, None] | words[i] if i in words else tails[:, i, None]
    words[14] = np.uint32(8 * length)
    a, b, c, d = (np.full((len(tails), heads.shape[1]), x, np.uint32)
                  for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476))
    f, low = np.empty_like(a), np.empty_like(a)
    for i in range(61):
        turn = i // 16
        if turn == 0:
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif turn == 1:
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif turn == 2:
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:
            np.invert(d, out=f)
            f |= b
            f ^= c
        f += a
        f += _MD5_ADDED[i]
        word = (i, 5 * i + 1, 3 * i + 5, 7 * i)[turn] % 16
        if word in words:
            f += words[word]
        shift = _MD5_SHIFTS[turn][i % 4]
        np.right_shift(f, np.uint32(32 - shift), out=low)
        f <<= np.uint32(shift)
        f |= low
        f += b
        a, b, c, d, f = d, f, b, c, a
    b += np.uint32(0x67452301)
    return b.byteswap()


def _texts(prefix: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``<prefix><id>:`` of every id as rows of bytes, and their lengths."""
    texts = [f"{prefix}{i}:".encode() for i in ids.tolist()]
    size = np.array([len(t) for t in texts])
    width = max(size)
    return np.array(texts, f"S{width}").view(np.uint8).reshape(len(texts), width), size


def start_hashes(doc_ids: np.ndarray, terms: np.ndarray, owner: np.ndarray, k: int,
                 seed: int) -> np.ndarray:
    """1 + the first 8 hex digits of md5("seed:doc_id:term_id:t"), k × pairs."""
    docs, doc_size = _texts(f"{seed}:", doc_ids)
    distinct, place = np.unique(terms, return_inverse=True)
    words, word_size = _texts("", distinct)
    out = np.empty((k, len(terms)))
    sizes = doc_size[owner] * 64 + word_size[place]
    for size in np.unique(sizes).tolist():
        of_doc, of_word = divmod(size, 64)
        length = of_doc + of_word
        alike = np.nonzero(sizes == size)[0]
        if length + len(str(k)) > 55:  # longer than one block of the hash
            for i in alike.tolist():
                head = docs[owner[i], :of_doc].tobytes() + words[place[i], :of_word].tobytes()
                out[:, i] = [int(hashlib.md5(head + b"%d" % t).hexdigest()[:8], 16) for t in range(k)]
            continue
        for first in range(0, len(alike), MESSAGES):
            at = alike[first:first + MESSAGES]
            text = np.zeros((len(at), -(-length // 4) * 4), np.uint8)
            text[:, :of_doc] = docs[owner[at], :of_doc]
            text[:, of_doc:length] = words[place[at], :of_word]
            heads = np.ascontiguousarray(text.view("<u4").T)
            for a, b in _alike_topics(k, max(1, MESSAGES // len(at))):
                tails = b"".join((bytes(length) + b"%d\x80" % t).ljust(64, b"\0") for t in range(a, b))
                out[a:b, at] = md5_heads(heads, np.frombuffer(tails, "<u4").reshape(-1, 16),
                                         length + len(str(a)))
    out += 1.0
    return out


def _alike_topics(k: int, most: int) -> Iterator[tuple[int, int]]:
    """Runs of at most ``most`` of k topics whose numbers have equally many digits."""
    a = 0
    while a < k:
        b = min(k, a + most, 10 ** len(str(a)))
        yield a, b
        a = b


def start_weigher(k: int, seed: int) -> Weigher:
    """Counts spread over topics by the hashes of the deterministic start."""
    def weigh(doc_ids, terms, cnt, owner, state):
        h = start_hashes(doc_ids, terms, owner, k, seed)
        return h * (cnt / h.sum(0))
    return weigh


def update_weigher(estimates, prior: float) -> Weigher:
    """Counts spread by φ[w,t] · (N[d,t] + prior), or by φ alone without a state.

    ``estimates`` is a broadcast of φ, k × terms.
    """
    def weigh(doc_ids, terms, cnt, owner, state):
        u = np.take(estimates.value, terms, axis=1)
        if state is not None:
            u *= np.take(state + prior, owner, axis=1)
        u *= cnt / u.sum(0)
        return u
    return weigh


def _weighted(columns: list, k: int, weigh: Weigher) -> Iterator[tuple]:
    """Terms, first pairs of documents and topic counts (k × pairs), for some documents at a time."""
    doc_ids, terms, counts, *state = columns
    ends = terms.offsets.to_numpy()
    ids = terms.values.to_numpy()
    cnt = counts.values.to_numpy()[counts.offsets[0].as_py():]
    cells = state[0].flatten().to_numpy().reshape(-1, k) if state else None
    doc_ids = doc_ids.to_numpy()
    a = 0
    while a < len(doc_ids):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + min(PAIRS, CELLS // k), "right")) - 1)
        owner = np.repeat(np.arange(b - a), np.diff(ends[a:b + 1]))
        some = ids[ends[a]:ends[b]]
        yield some, ends[a:b] - ends[a], weigh(
            doc_ids[a:b], some, cnt[ends[a] - ends[0]:ends[b] - ends[0]], owner,
            None if cells is None else np.ascontiguousarray(cells[a:b].T))
        a = b


def _cells(values: np.ndarray, k: int) -> pa.ListArray:
    """Topic counts (k in a row for each document or term) as lists of k."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) // k + 1, dtype=np.int32) * k),
                                    pa.array(values))


def document_sums(columns: list, k: int, weigh: Weigher,
                  seen: Callable[[np.ndarray, np.ndarray], None] | None = None) -> pa.Array:
    """The k topic counts of every document; ``seen`` gets the terms and topic counts behind them."""
    sums = [np.zeros(0)]
    for terms, starts, c in _weighted(columns, k, weigh):
        sums.append(np.add.reduceat(c, starts, axis=1).T.ravel())
        if seen:
            seen(terms, c)
    return _cells(np.concatenate(sums), k)


def topic_sums(batches: Iterator[pa.RecordBatch], k: int, weigh: Weigher) -> Iterator[pa.RecordBatch]:
    """``doc_id, term_id, n``: the k topic counts of every document, and of every term in a task.

    One of the two ids is null. Every pair is weighed once for both.
    """
    total, held = np.zeros((k, 0)), np.zeros(0, bool)

    def add(terms: np.ndarray, c: np.ndarray) -> None:
        nonlocal total, held
        size = max(total.shape[1], int(terms.max()) + 1)
        total = np.pad(total, ((0, 0), (0, size - total.shape[1])))
        held = np.pad(held, (0, size - len(held)))
        held[terms] = True
        for t in range(k):
            total[t] += np.bincount(terms, c[t], size)

    for batch in batches:
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "term_id": pa.nulls(len(batch), pa.int32()),
            "n": document_sums(batch.columns, k, weigh, add)})
    found = np.nonzero(held)[0]
    yield pa.RecordBatch.from_pydict({
        "doc_id": pa.nulls(len(found), pa.int64()), "term_id": pa.array(found, pa.int32()),
        "n": _cells(total[:, found].T.ravel(), k)})
