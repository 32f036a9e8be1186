"""The context tree is compared with a recursive version that holds it in memory."""

from collections import Counter
from math import exp, lgamma, log, log10, pi

from pyspark.sql import functions as F

from notetopics.llm import language_model

TEXTS = ["the cat sat on the mat", "The  cat ate", "a dog sat on the log", None, "", "É è the the",
         "the cat sat on the log", "zebra the"]


def _bits(text):
    """(context, bits before, bit) of every bit of a text and its end."""
    data = bytes([language_model.END]) * language_model.DEPTH + text + bytes([language_model.END])
    for i in range(language_model.DEPTH, len(data)):
        for k in range(8):
            yield data[i - language_model.DEPTH:i], (256 | data[i]) >> (8 - k), data[i] >> (7 - k) & 1


def _plain_scores(training, texts):
    seen, below = Counter(), {}
    for text in training:
        for context, before, bit in _bits(text):
            for d in range(language_model.DEPTH + 1):
                seen[context[d:], before, bit] += 1
                if d:
                    below.setdefault((context[d:], before), set()).add(context[d - 1:])

    def own(context, before):
        a, b = (seen[context, before, bit] for bit in (0, 1))
        return lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi)

    def weighted(context, before):
        if len(context) == language_model.DEPTH:
            return own(context, before)
        longer = sum(weighted(c, before) for c in below[context, before])
        return log(0.5 * exp(own(context, before)) + 0.5 * exp(longer))

    def one(context, before):
        sure, left, last = 0.0, 1.0, 0.5
        for d in range(language_model.DEPTH, -1, -1):
            a, b = (seen[context[d:], before, bit] for bit in (0, 1))
            if a + b == 0:
                break
            estimate = (b + 0.5) / (a + b + 1)
            last = sure + left * estimate
            if d:
                stay = 0.5 * exp(own(context[d:], before) - weighted(context[d:], before))
                sure, left = sure + left * stay * estimate, left * (1 - stay)
        return last

    return [sum(log10(one(c, before) if bit else 1 - one(c, before)) for c, before, bit in _bits(t))
            for t in texts]


def test_scores_equal_those_of_a_tree_in_memory(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, score string")
    got = language_model.score_texts(docs, F.col("doc_id") < 6).collect()
    plain = [b" ".join(language_model.text_words(t)) for t in TEXTS]
    want = _plain_scores([*plain[:6], plain[0]], plain)
    assert len(got) == len(TEXTS) + 1
    assert all(abs(r.score - want[r.doc_id]) < 1e-6 for r in got)

    words = Counter(w for t in [*plain[:6], plain[0]] for w in [*t.split(), b""])
    whole = sum(words.values()) + 0.1 * (len(words) + 1)
    for r in got:
        tokens = [*plain[r.doc_id].split(), b""]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in words for w in tokens))
        assert abs(r.base_score - sum(log10((words[w] + 0.1) / whole) for w in tokens)) < 1e-9


def test_next_bytes_share_all_probability(spark):
    context = int.from_bytes(b"abcdefgh"[:language_model.DEPTH], "big") << 8
    rows = [(context + x, {65: 5, 66: 2, 200: 1}.get(x, 0)) for x in range(256)]
    scores = language_model.sequence_scores(spark.createDataFrame(rows, "gram long, n long"))
    assert abs(sum(10 ** r.score for r in scores.collect()) - 1) < 1e-9


def test_without_training_texts_all_bytes_are_equal(spark):
    docs = spark.createDataFrame([(1, "abc"), (None, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(False)).collect()}
    assert abs(got[1].score + 32 * log10(2)) < 1e-9 and got[1].n_known == 0
    assert abs(got[None].score + 8 * log10(2)) < 1e-9


def test_tables_that_grow_with_the_corpus_never_pass_the_driver(spark, monkeypatch):
    plans, store = [], language_model.stored

    def kept(table, *given):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return store(table, *given)

    monkeypatch.setattr(language_model, "stored", kept)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    language_model.score_texts(docs, F.lit(True))
    assert sum("SortMergeJoin" in p for p in plans) == language_model.DEPTH + 2
    assert not any("Broadcast" in p for p in plans)
