import hashlib

import numpy as np
import pyarrow as pa
import pytest

from notetopics.operators import em, em_steps


@pytest.mark.parametrize("seed", [42, 10**18])  # the longer one makes texts of more than one hash block
def test_start_hashes_are_those_of_md5(seed):
    docs, terms = np.array([7, -12, 2**62]), np.array([0, 31, 9999, 31, 2**30])
    owner = np.array([0, 0, 1, 2, 2])
    got = em_steps.start_hashes(docs, terms, owner, 12, seed)
    want = [[1 + int(hashlib.md5(f"{seed}:{docs[d]}:{w}:{t}".encode()).hexdigest()[:8], 16)
             for d, w in zip(owner, terms, strict=True)] for t in range(12)]
    assert (got == np.array(want)).all()


def test_few_pairs_hash_many_topics_at_once(monkeypatch):
    sizes, heads = [], em_steps.md5_heads

    def counted(*given):
        sizes.append(heads(*given).size)
        return heads(*given)

    monkeypatch.setattr(em_steps, "md5_heads", counted)
    em_steps.start_hashes(np.array([7]), np.array([11, 12, 13]), np.zeros(3, int), 120, 42)
    assert sizes == [30, 270, 60]  # topics of one, two and three digits


def _fit(spark, k):
    counts = spark.createDataFrame([(d, (d * 7 + j * j) % 40, 1 + j % 3) for d in range(50) for j in range(6)],
                                   "doc_id long, term_id int, cnt long")
    vocab = spark.createDataFrame([(t, f"term{t}") for t in range(40)], "term_id int, term string")
    model = em.lda_em(counts, vocab, k=k, max_iter=2)
    return [np.array([list(r)[1:] for r in state.orderBy(key).collect()])
            for state, key in ((model.docs, "doc_id"), (model.terms, "term_id"))]


def test_models_too_large_to_send_give_the_same(spark, monkeypatch):
    sent = _fit(spark, 12)
    monkeypatch.setattr(em, "MAX_BROADCAST_CELLS", 0)
    for a, b in zip(sent, _fit(spark, 12), strict=True):
        assert np.allclose(a, b, rtol=1e-12)


def test_batches_are_cut_anywhere(monkeypatch):
    monkeypatch.setattr(em_steps, "PAIRS", 7)
    counts, k = np.arange(1.0, 9), 3
    lists = [pa.ListArray.from_arrays([0, 1, 5, 8], pa.array(x)) for x in (np.arange(8, dtype=np.int32), counts)]
    columns = [pa.array([1, 2, 3]), *lists]
    weigh = em_steps.start_weigher(k, 42)
    per_doc = em_steps.document_sums(columns, k, weigh)
    assert np.allclose([sum(n) for n in per_doc.to_pylist()], [1, 14, 21])
    part = [c.slice(1) for c in columns]
    assert np.allclose(em_steps.document_sums(part, k, weigh).to_pylist(), per_doc.to_pylist()[1:])


def test_an_update_of_many_topics_moves_no_documents(spark):
    counts = spark.createDataFrame([(d, t, 1) for d in range(9) for t in range(4)],
                                   "doc_id long, term_id int, cnt long")
    params = em.em_params(50, 1, vocab_size=4)
    documents = em.prepare_documents(counts)
    docs, terms = em._started(documents, params, None)
    docs = em.checkpoint_partitioned(docs)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        docs, terms = em._updated(documents, docs, terms, params)
        plans = [x._jdf.queryExecution().executedPlan().toString() for x in (docs, terms)]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for plan, key in zip(plans, ("doc_id", "term_id"), strict=True):
        # only the sums move, after the join, and no row is made per document and term
        assert plan.count("hashpartitioning") == plan.count(f"hashpartitioning({key}") == 1
        assert plan.index("hashpartitioning") < plan.index("ShuffledHashJoin") and "Generate" not in plan


def test_a_small_fit_starts_few_tasks_and_weighs_pairs_once(spark, monkeypatch):
    counts = spark.createDataFrame([(d, t, 1) for d in range(40) for t in range(5)],
                                   "doc_id long, term_id int, cnt long")
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 90))
    try:
        assert em.prepare_documents(counts).rdd.getNumPartitions() == cores
        monkeypatch.setattr(em, "PARTITION_PAIRS", 10)
        assert em.prepare_documents(counts).rdd.getNumPartitions() == max(cores, 20)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    weighed = spark.sparkContext.accumulator(0)
    start = em_steps.start_weigher

    def counting(k, seed):
        weigh = start(k, seed)

        def count(doc_ids, terms, *rest):
            weighed.add(len(terms))
            return weigh(doc_ids, terms, *rest)
        return count

    monkeypatch.setattr(em_steps, "start_weigher", counting)
    vocab = spark.createDataFrame([(t, f"t{t}") for t in range(5)], "term_id int, term string")
    em.lda_em(counts, vocab, k=2, max_iter=1, stop_after=0)
    assert weighed.value == 200
