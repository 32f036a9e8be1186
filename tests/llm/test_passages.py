"""Shared passages are found wherever and however often they stand."""

import random

import numpy as np

from notetopics.llm import passages


def _grams(rng, n):
    return rng.integers(0, 1 << 32, n, dtype=np.uint64)


def test_inserted_paragraphs_and_other_orders():
    rng = np.random.default_rng(1)
    x, y, new = _grams(rng, 200), _grams(rng, 150), _grams(rng, 120)
    a, b = np.concatenate([x, y]), np.concatenate([x, new, y])
    assert passages.common_passages(a, b, 46) == ([(0, 350)], [(0, 200), (320, 470)])
    assert passages.common_passages(b, a, 46) == ([(0, 200), (320, 470)], [(0, 350)])
    assert passages.common_passages(a, np.concatenate([y, new, x]), 46) == (
        [(0, 350)], [(0, 150), (270, 470)])
    assert passages.common_passages(x, np.concatenate([x, new, x]), 46) == (
        [(0, 200)], [(0, 200), (320, 520)])


def test_repetitive_texts_are_aligned_once():
    rng = np.random.default_rng(2)
    a = np.tile(_grams(rng, 3), 2000)
    assert passages.common_passages(a, a[:5001], 46) == ([(0, 6000)], [(0, 5001)])


def test_short_near_copies_share_a_signature():
    rng = np.random.default_rng(3)
    met = 0
    for _ in range(200):
        x = _grams(rng, 46)
        y = np.concatenate([x[:21], _grams(rng, 5), x[26:]])  # one word in the middle differs
        a, b = (np.concatenate([_grams(rng, 100), z, _grams(rng, 100)]) for z in (x, y))
        met += len(np.intersect1d(passages.window_signs(a, 46)[0], passages.window_signs(b, 46)[0])) > 0
        assert passages.common_passages(a, b, 46) == ([(100, 146)], [(100, 146)])
    assert met >= 198


def test_windows_of_joined_texts_are_those_of_each():
    rng = np.random.default_rng(4)
    texts = [_grams(rng, 90), np.tile(_grams(rng, 3), 40), _grams(rng, 46), _grams(rng, 200)]
    ends = np.cumsum([len(x) + 1 for x in texts])
    joined = np.concatenate([y for x in texts for y in (x, np.zeros(1, np.uint64))])
    signs, at = passages.window_signs(joined, 46, ends - 1)
    alone = [passages.window_signs(x, 46) for x in texts]
    assert set(zip(signs.tolist(), at.tolist())) == {
        (sign, int(end) - len(x) - 1 + place) for x, end, (s, p) in zip(texts, ends, alone)
        for sign, place in zip(s.tolist(), p.tolist())}


def test_a_common_phrase_does_not_pair_all_its_texts(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    phrase, before = rng.choices(words, k=25), rng.choices(words, k=40)
    rows = [(i, " ".join(rng.choices(words, k=80) + (before if i in (100, 150) else []) + phrase
                         + rng.choices(words, k=80))) for i in range(200)]
    pairs, verified = [], passages._verified

    def counted(found, *rest):
        pairs.append(found.count())
        return verified(found, *rest)

    monkeypatch.setattr(passages, "_verified", counted)
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.end, r.other_id) for r in got} == {(100, 80, 145, 150), (150, 80, 145, 100)}
    assert sum(pairs) < 20 * len(rows)
