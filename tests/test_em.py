import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from notetopics.operators import em, topics
from notetopics.plans.corpus import note_bag_of_words


def test_one_update_from_given_start(spark):
    params = em.em_params(2, 1, vocab_size=3, alpha=26.0, eta=1.1)
    resp = spark.createDataFrame(
        [(0, 0, 2.0, 1.0, 0.0), (0, 1, 1.0, 0.5, 0.5), (1, 1, 1.0, 0.5, 0.5),
         (1, 2, 3.0, 0.0, 1.0)], "doc_id long, term_id int, cnt double, g0 double, g1 double")
    counts = resp.select("doc_id", "term_id", "cnt")
    weighted = resp.select("doc_id", "term_id", F.expr("array(cnt * g0, cnt * g1)").alias("c"))
    for _ in range(2):
        docs, terms = (em.cell_sums(weighted, key, 2) for key in ("doc_id", "term_id"))
        weighted = em.weighted_responsibilities(counts, docs, terms, params)
    docs, terms = em.to_columns(docs, "doc_id", 2), em.to_columns(terms, "term_id", 2)
    vocab = spark.createDataFrame([(i, f"t{i}", 1) for i in range(3)],
                                  "term_id int, term string, term_count long")
    model = em.EMModel(params=params, vocab=vocab, docs=docs, terms=terms)
    tw = {(r.term_id, r.topic): r.weight for r in model.term_weights().collect()}
    dw = {(r.doc_id, r.topic): r.weight for r in model.doc_weights().collect()}
    want_terms = {(0, 0): 0.611062, (0, 1): 0.017096, (1, 0): 0.354590, (1, 1): 0.228848,
                  (2, 0): 0.034348, (2, 1): 0.754055}
    want_docs = {(0, 0): 0.839562, (0, 1): 0.160438, (1, 0): 0.161757, (1, 1): 0.838243}
    for key, want in want_terms.items():
        assert tw[key] == pytest.approx(want, abs=1e-6)
    for key, want in want_docs.items():
        assert dw[key] == pytest.approx(want, abs=1e-6)


def numpy_em(rows, k, v, max_iter, seed, alpha, eta):
    """Brute-force MAP-EM over (doc, term, cnt) rows with the md5 start."""
    docs = sorted({d for d, _, _ in rows})
    index = {d: i for i, d in enumerate(docs)}
    d_idx = np.array([index[d] for d, _, _ in rows])
    w_idx = np.array([w for _, w, _ in rows])
    cnt = np.array([c for _, _, c in rows], dtype=float)
    h = np.array([[1 + int(hashlib.md5(f"{seed}:{d}:{w}:{t}".encode()).hexdigest()[:8], 16)
                   for t in range(k)] for d, w, _ in rows], dtype=float)
    g = h / h.sum(axis=1, keepdims=True)

    def state(g):
        nd = np.zeros((len(docs), k))
        nw = np.zeros((v, k))
        np.add.at(nd, d_idx, cnt[:, None] * g)
        np.add.at(nw, w_idx, cnt[:, None] * g)
        return nd, nw

    nd, nw = state(g)
    for _ in range(max_iter):
        nt = nw.sum(axis=0)
        u = (nw[w_idx] + eta - 1) * (nd[d_idx] + alpha - 1) / (nt + v * (eta - 1))
        g = u / u.sum(axis=1, keepdims=True)
        nd, nw = state(g)
    return docs, nd, nw


@pytest.fixture(scope="module")
def small_fit(spark, data_root):
    bow = note_bag_of_words(spark, f"{data_root}/sf0.001")
    counts = bow.counts()
    model = em.lda_em(counts, bow.vocab, k=3, max_iter=10, seed=42, vocab_size=bow.vocab_size)
    return bow, counts, model


def test_fit_matches_brute_force(small_fit):
    bow, counts, model = small_fit
    rows = [(r.doc_id, r.term_id, r.cnt) for r in counts.collect()]
    docs, nd, nw = numpy_em(rows, 3, bow.vocab_size, 10, 42, 50 / 3 + 1, 1.1)
    want = nw / nw.sum(axis=0)
    got = np.zeros_like(want)
    for r in model.term_weights().collect():
        got[r.term_id, r.topic] = r.weight
    assert np.allclose(got, want, atol=1e-10)
    dw = {(r.doc_id, r.topic): r.weight for r in model.doc_weights().collect()}
    share = nd / nd.sum(axis=1, keepdims=True)
    for i, d in enumerate(docs):
        for t in range(3):
            assert dw[(d, t)] == pytest.approx(share[i, t], abs=1e-10)


def test_weights_sum_to_one_and_counts_add_up(small_fit):
    _, counts, model = small_fit
    per_topic = model.term_weights().groupBy("topic").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in per_topic)
    per_doc = model.doc_weights().groupBy("doc_id").agg(F.sum("weight").alias("s"))
    assert per_doc.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    lengths = counts.groupBy("doc_id").agg(F.sum("cnt").alias("n"))
    state = model.docs.select("doc_id", (F.col("n0") + F.col("n1") + F.col("n2")).alias("m"))
    assert lengths.join(state, "doc_id").where(F.abs(F.col("n") - F.col("m")) > 1e-6).count() == 0


def test_fit_ignores_partitioning(spark, small_fit):
    bow, counts, model = small_fit
    shuffled = counts.repartition(3, "term_id").orderBy(F.rand(5))
    again = em.lda_em(shuffled, bow.vocab, k=3, max_iter=10, seed=42, vocab_size=bow.vocab_size)
    a = {(r.term_id, r.topic): r.weight for r in model.term_weights().collect()}
    b = {(r.term_id, r.topic): r.weight for r in again.term_weights().collect()}
    assert max(abs(a[key] - b[key]) for key in a) < 1e-12


def test_resume_equals_uninterrupted(spark, small_fit, scratch):
    bow, counts, model = small_fit
    state_dir = f"{scratch}/state"
    em.lda_em(counts, bow.vocab, k=3, max_iter=10, seed=42, vocab_size=bow.vocab_size,
              state_dir=state_dir, stop_after=4)
    assert em.EMState(spark, state_dir).last_complete() == 4
    with pytest.raises(ValueError):
        em.resume_em(counts, bow.vocab, state_dir, from_update=7)
    resumed = em.resume_em(counts, bow.vocab, state_dir)
    a = {(r.term_id, r.topic): r.weight for r in model.term_weights().collect()}
    b = {(r.term_id, r.topic): r.weight for r in resumed.term_weights().collect()}
    assert max(abs(a[key] - b[key]) for key in a) < 1e-12


def test_save_and_load(spark, small_fit, scratch):
    _, _, model = small_fit
    model.save(f"{scratch}/model")
    loaded = em.EMModel.load(spark.newSession(), f"{scratch}/model")
    assert loaded.params == model.params
    a = sorted(topics.top_terms_per_topic(model.term_weights(), model.vocab).collect())
    b = sorted(topics.top_terms_per_topic(loaded.term_weights(), loaded.vocab).collect())
    assert a == b
    assert sorted(model.doc_weights().collect()) == sorted(loaded.doc_weights().collect())
    with pytest.raises(FileNotFoundError):
        em.EMModel.load(spark, f"{scratch}/nothing-here")


@pytest.mark.parametrize("kwargs", [dict(k=1), dict(k=3, max_iter=0), dict(k=3, alpha=1.0),
                                    dict(k=3, eta=0.5), dict(k=3, vocab_size=0)])
def test_parameters_are_checked(kwargs):
    args = dict(k=3, max_iter=10, vocab_size=10)
    args.update(kwargs)
    with pytest.raises(ValueError):
        em.em_params(**args)


def test_planted_topics_are_recovered(spark):
    rows = [(i, (i % 3) * 10 + j, 10 + (i + j) % 5) for i in range(60) for j in range(10)]
    counts = spark.createDataFrame(rows, "doc_id long, term_id int, cnt long")
    vocab = spark.createDataFrame([(i, f"w{i:02d}", 1) for i in range(30)],
                                  "term_id int, term string, term_count long")
    model = em.lda_em(counts, vocab, k=3, max_iter=30, seed=42, vocab_size=30)
    top = topics.top_terms_per_topic(model.term_weights(), vocab, 10)
    leads = topics.top_topics_from_state(model.docs, 3)
    blocks = topics.topic_blocks(top, leads, 10).collect()
    assert sorted(r.block for r in blocks) == [0, 1, 2]
    assert min(r.min_weight for r in blocks) > 0.999


def test_log_likelihood_matches_brute_force(spark, small_fit):
    bow, counts, model = small_fit
    params = model.params
    rows = [(r.doc_id, r.term_id, r.cnt) for r in counts.collect()]
    docs_ids, nd, nw = numpy_em(rows, params.k, params.vocab_size, params.max_iter,
                                params.seed, params.alpha, params.eta)
    phi = (nw + params.eta - 1) / (nw.sum(axis=0) + params.vocab_size * (params.eta - 1))
    theta = (nd + params.alpha - 1) / (nd.sum(axis=1, keepdims=True)
                                       + params.k * (params.alpha - 1))
    index = {d: i for i, d in enumerate(docs_ids)}
    want = sum(c * np.log(theta[index[d]] @ phi[w]) for d, w, c in rows)
    docs = em.to_cells(model.docs, "doc_id", params.k)
    terms = em.to_cells(model.terms, "term_id", params.k)
    got = em.log_likelihood(em.prepare_counts(counts), docs, terms, params).first()
    assert got.n_tokens == sum(c for _, _, c in rows)
    assert got.log_likelihood == pytest.approx(want, rel=1e-9)


def test_log_likelihood_rises_over_the_fit(spark, data_root):
    from notetopics.plans import em_jobs

    rows = em_jobs.em_log_likelihood(spark, f"{data_root}/sf0.001").orderBy("update").collect()
    assert [r.update for r in rows] == list(range(11))
    assert len({r.n_tokens for r in rows}) == 1
    assert rows[-1].log_likelihood_per_token > rows[0].log_likelihood_per_token
    for r in rows:
        assert r.perplexity == pytest.approx(np.exp(-r.log_likelihood_per_token))


def test_state_folder_and_input_are_guarded(spark, scratch):
    counts = spark.createDataFrame([(d, t, 1 + (d + t) % 3) for d in range(6) for t in range(4)],
                                   "doc_id long, term_id int, cnt long")
    vocab = spark.createDataFrame([(t, f"term{t}") for t in range(4)], "term_id int, term string")
    folder = f"{scratch}/fit"
    em.lda_em(counts, vocab, k=2, max_iter=3, state_dir=folder, stop_after=1)
    with pytest.raises(ValueError, match="already holds a fit"):
        em.lda_em(counts, vocab, k=2, max_iter=3, seed=7, state_dir=folder)
    with pytest.raises(ValueError, match="changed since"):
        em.resume_em(counts.where("doc_id < 5"), vocab, folder)
    assert em.resume_em(counts, vocab, folder).docs.count() == 6


def test_an_update_moves_no_counts_and_no_document_state(spark, small_fit):
    bow, counts, model = small_fit
    prepared = em.prepare_counts(counts)
    weighted = em.start_weights(prepared, 3, 42)
    docs = em.checkpoint_partitioned(em.cell_sums(weighted, "doc_id", 3))
    terms = em.to_cells(model.terms, "term_id", 3)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        update = em.cell_sums(em.weighted_responsibilities(prepared, docs, terms, model.params),
                              "doc_id", 3)
        plan = update._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "ShuffledHashJoin" in plan and "hashpartitioning" not in plan
