from pyspark.sql import functions as F

from notetopics.operators import online, topics


def _planted(spark):
    rows = [(i, (i % 3) * 10 + j, 10 + (i + j) % 5) for i in range(60) for j in range(10)]
    counts = spark.createDataFrame(rows, "doc_id long, term_id int, cnt long")
    vocab = spark.createDataFrame([(i, f"w{i:02d}", 1) for i in range(30)],
                                  "term_id int, term string, term_count long")
    tokens = counts.join(vocab, "term_id").select("doc_id", F.expr("array_repeat(term, int(cnt))").alias("tokens"))
    return online.vectorize(online.merge_records(tokens), vocab), vocab


def test_mini_batch_fraction():
    assert online.mini_batch_fraction(1000, 10) == 0.2 + 1 / 1000
    assert online.mini_batch_fraction(1, 1) == 1.0


def test_online_recovers_planted_topics_for_several_seeds(spark):
    vectors, vocab = _planted(spark)
    for seed in (42, 1, 2):
        model = online.lda_online(vectors, k=3, max_iter=50, seed=seed,
                                  fraction=online.mini_batch_fraction(60, 50), num_partitions=1)
        weights = online.online_term_weights(spark, model, 30)
        sums = weights.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
        assert all(abs(r.s - 1) < 1e-9 for r in sums)
        top = topics.top_terms_per_topic(weights, vocab, 10)
        blocks = top.groupBy("topic").agg(F.collect_set(F.floor(F.col("term_id") / 10))
                                          .alias("b")).collect()
        assert sorted(tuple(r.b) for r in blocks) == [(0,), (1,), (2,)]


def test_same_seed_and_partitioning_give_same_model(spark):
    vectors, _ = _planted(spark)
    runs = []
    for _ in range(2):
        model = online.lda_online(vectors, k=3, max_iter=5, seed=7, num_partitions=2)
        runs.append(sorted(online.online_term_weights(spark, model, 30).collect()))
    assert runs[0] == runs[1]
