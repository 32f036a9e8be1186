"""Repeated deliveries leave one row."""

import random

import corpus_pipeline


def test_repeated_rows_stay_once(spark):
    random.seed(8)
    # made-up texts
    a, b, c, d = (" ".join(f"w{random.randrange(5000)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b), (4, c), (None, d), (None, d), (None, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, a), (3, b), (4, c), (None, d), (None, None), (5, None)], key=str)
