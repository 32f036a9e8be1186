import numpy as np
import pytest

from notetopics.operators import em
from notetopics.plans import new_notes

WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord"]
OLD_DOCS = [(i, " ".join(WORDS[(i + j) % 4] for j in range(3 + i % 3))) for i in range(8)]


def slow_mixture(phi, cnt, prior):
    """N[d,t] by repeating its defining equation until nothing changes."""
    n = np.full(phi.shape[1], cnt.sum() / phi.shape[1])
    for _ in range(200_000):
        g = phi * (n + prior)
        new = (cnt[:, None] * g / g.sum(1, keepdims=True)).sum(0)
        if np.abs(new - n).max() < 1e-14 * cnt.sum():
            break
        n = new
    return n / n.sum()


@pytest.fixture(scope="module")
def saved(spark):
    """A small model over made-up notes."""
    from notetopics.plans.corpus import bag_of_words

    docs = spark.createDataFrame(OLD_DOCS, "doc_id long, text string")
    bow = bag_of_words(docs, [])
    return em.lda_em(bow.counts(), bow.vocab, k=2, max_iter=4, vocab_size=bow.vocab_size)


def arrays(model):
    terms = {r.term_id: r.term for r in model.vocab.collect()}
    return {terms[r.term_id]: np.array([r.n0, r.n1]) for r in model.terms.collect()}


def test_refresh_starts_from_the_saved_topics(spark, saved):
    # "delta" leaves the texts and "ember" and "fjord" are new.
    docs = [(i, t.replace("delta", "ember")) for i, t in OLD_DOCS] + [(100, "fjord fjord amber")]
    model = new_notes.refreshed_model(saved, spark.createDataFrame(docs, "doc_id long, text string"), [])
    old, p = arrays(saved), saved.params
    vocab = sorted({w for _, t in docs for w in t.split()})
    rows = [(d, vocab.index(w), t.split().count(w)) for d, t in docs for w in sorted(set(t.split()))]
    ids = {d: i for i, (d, _) in enumerate(docs)}
    d, w, cnt = (np.array(c) for c in zip(*[(ids[a], b, float(c)) for a, b, c in rows]))
    smooth, v = p.eta - 1, len(vocab)
    s = np.array([old.get(word, np.zeros(2)) for word in vocab])
    g = ((s + smooth) / (sum(old.values()) + v * smooth))[w]
    for _ in range(p.max_iter + 1):
        c = cnt[:, None] * g / g.sum(1, keepdims=True)
        nd, nw = np.zeros((len(docs), 2)), np.zeros((v, 2))
        np.add.at(nd, d, c)
        np.add.at(nw, w, c)
        g = (nw[w] + smooth) * (nd[d] + p.alpha - 1) / (nw.sum(0) + v * smooth)
    got = arrays(model)
    assert sorted(got) == vocab
    for i, word in enumerate(vocab):
        assert got[word] == pytest.approx(nw[i], abs=1e-9)


def test_exported_notes_get_topics_from_a_saved_model(spark, data_root):
    folder = f"{data_root}/sf0.001"
    path = new_notes.save_note_model(spark, folder)
    before = sorted(em.EMModel.load(spark, path).terms.collect())
    rows = new_notes.new_note_topics(spark, folder, path).collect()
    ids = {r.doc_id for r in rows}
    assert ids <= {r.doc_id for r in new_notes.exported_texts(spark, folder).collect()}
    assert len(rows) == 3 * len(ids) > 0
    assert all(abs(sum(r.weight for r in rows if r.doc_id == i) - 1) < 1e-12 for i in ids)
    assert sorted(em.EMModel.load(spark, path).terms.collect()) == before
    top = new_notes.refresh_topic_model(spark, folder, path).collect()
    assert sorted((r.topic, r["rank"]) for r in top) == [(t, r) for t in range(3) for r in range(1, 11)]
