"""Texts that lie outside the bulk of their source are rejected."""

import random

from notetopics.llm import quality


def test_tables_among_prose_are_rejected(spark):
    random.seed(7)
    words = ["".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(900)]
    # made-up texts: every fiftieth has a bar between its words
    rows = [(i, (" | " if i % 50 == 0 else " ").join(random.choices(words, k=random.randint(60, 200))),
             "en", "s") for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality.judge_documents(df).where("not kept").collect()
    assert {r.doc_id for r in got} == set(range(0, 500, 50))


def test_single_and_equal_texts_are_kept(spark):
    prose = "one two three four five six seven eight nine ten eleven twelve"
    for n in (1, 150):
        rows = spark.createDataFrame([(i, prose, "en", "s") for i in range(n)],
                                     "doc_id long, text string, lang string, source string")
        assert quality.judge_documents(rows).where("kept").count() == n
