"""Variants match comparing every pair of words."""

import random

from notetopics.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) if v else None for w, v in near.items()}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None)
            for w, n in counts.items()}


def vocabulary(letters):
    """Made-up words that are near each other in many ways, with counts."""
    rng = random.Random(11)
    words = {"".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(40)}
    for _ in range(3):
        for w in sorted(words):
            i = rng.randrange(len(w) + 1)
            words.add(rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:],
                                  w[:i] + rng.choice(letters) + w[i + 1:]]))
    return {w: rng.choice([5, 6, 30, 200]) for w in sorted(words) if len(w) >= 6}


def test_variants_match_all_pairs(spark, monkeypatch):
    counts = vocabulary("abé") | {"abaaba": 5, "xabaaba": 25, "xabaabax": 125, "ÿÿÿÿÿÿ": 9, "ÿÿÿÿÿ": 40}
    counts["rareword"] = 4
    texts = [" ".join([w.upper() if w.isascii() and i % 2 else w] * n) for i, (w, n) in enumerate(counts.items())]
    docs = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "123 !"]], "text string, n int")
    want = plain({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    for block in (10_000, 40):
        monkeypatch.setattr(spelling, "BLOCK", block)
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
        assert got == want


def test_texts_without_frequent_words_give_no_rows(spark):
    docs = spark.createDataFrame([("seldom written",), (None,)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.where("false")).collect() == []
