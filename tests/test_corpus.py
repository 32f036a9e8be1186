from pyspark.sql import functions as F

from notetopics.operators import vectors, vocabulary
from notetopics.plans.corpus import bag_of_words

# Made-up notes for the test.
NOTES = [
    (1, 10, "2130-01-01", "Patient has CARDIAC murmur,\r\n\r\ncardiac \"stent\" placed"),
    (2, 10, "2130-01-02", "Aspirin81mg for the murmur"),
    (3, 20, "2130-01-01", "Renal failure;\nrenal dialysis"),
    (4, 20, "2130-01-02", None),
    (5, 30, "2130-01-01", "BP ok 120/80"),
    (6, 40, "2130-01-01", None),
]
STOP = ["patient", "placed", "the", "can't"]


def _notes(spark):
    return spark.createDataFrame(NOTES, "row_id long, subject_id long, day string, text string") \
        .withColumn("chartdate", F.to_date("day")).withColumn(
            "charttime", F.lit(None).cast("timestamp_ntz"))


def test_vocabulary_and_counts_per_patient(spark):
    notes = _notes(spark)
    docs = notes.select(F.col("row_id").alias("doc_id"), "subject_id", "text")
    bow = bag_of_words(docs, STOP, keep=("subject_id",), size=5)
    vocab = [(r.term_id, r.term, r.term_count) for r in bow.vocab.orderBy("term_id").collect()]
    assert vocab == [(0, "cardiac", 2), (1, "murmur", 2), (2, "renal", 2), (3, "aspirin", 1),
                     (4, "dialysis", 1)]
    counts = {(r.doc_id, r.term_id): r.cnt for r in bow.grouped_counts("subject_id").collect()}
    assert counts == {(10, 0): 2, (10, 1): 2, (10, 3): 1, (20, 2): 2, (20, 4): 1}
    assert docs.count() == 6


def test_vocabulary_ties_do_not_depend_on_layout(spark):
    words = [f"term{chr(97 + i)}" for i in range(8)]
    rows = [(i, " ".join(words[: 1 + i % 8])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = bag_of_words(docs, [], size=5).vocab.orderBy("term_id").collect()
    again = bag_of_words(docs.repartition(7).orderBy(F.rand(3)), [], size=5).vocab \
        .orderBy("term_id").collect()
    assert first == again
    freq = vocabulary.term_frequencies(docs.select(F.split("text", " ").alias("tokens")))
    ties = vocabulary.vocabulary_cutoff_ties(freq, bag_of_words(docs, [], size=5).vocab)
    tied = sorted((r.term, r.in_vocabulary) for r in ties.collect())
    assert tied == [("terme", True)]


def test_count_laws_and_sparse_form(spark, data_root):
    from notetopics.plans.corpus import note_bag_of_words

    bow = note_bag_of_words(spark, f"{data_root}/odd")
    counts = bow.counts()
    total = counts.agg(F.sum("cnt")).first()[0]
    assert total == bow.vocab.agg(F.sum("term_count")).first()[0]
    sparse = vectors.sparse_vectors(bow.tokens, counts, bow.vocab_size)
    flat = sparse.select("doc_id", F.inline(F.arrays_zip(F.col("indices").alias("term_id"),
                                                         F.col("values").alias("cnt"))))
    a = sorted((r.doc_id, r.term_id, int(r.cnt)) for r in flat.collect())
    b = sorted((r.doc_id, r.term_id, r.cnt) for r in counts.collect())
    assert a == b
    assert sparse.count() == bow.tokens.count()
    encoded = vectors.encode_terms(bow.tokens, bow.vocab)
    assert encoded.count() == total


def test_approximate_frequencies_are_within_bounds(spark, data_root):
    from notetopics.plans import note_jobs

    exact = {r.term: r.term_count for r in
             note_jobs.note_term_frequencies(spark, f"{data_root}/odd").collect()}
    n = sum(exact.values())
    est = {r.term: r.est_count for r in
           note_jobs.approx_note_term_frequencies(spark, f"{data_root}/odd").collect()}
    for term, count in exact.items():
        if count >= n / 1000:
            assert term in est
    for term, value in est.items():
        assert exact[term] >= n / 2000
        assert abs(value - exact[term]) <= n / 2000
    distinct = note_jobs.approx_note_distinct_terms(spark, f"{data_root}/odd").first()[0]
    assert abs(distinct - len(exact)) <= 0.05 * len(exact)


def test_frequent_terms_hold_their_bounds_with_more_terms_than_tracked(spark):
    docs = spark.range(200).select(F.expr(
        "transform(sequence(1, 1000), i -> concat('w', int(exp(pmod(hash(id, i), 10000) / 10000D * 12))))")
        .alias("tokens"))
    exact = {r.term: r.term_count for r in vocabulary.term_frequencies(docs).collect()}
    n, support, error = sum(exact.values()), 0.01, 0.005
    tracked = 2 * vocabulary.SKETCH_ERROR / error
    assert n == 200_000 and len(exact) > 3 * tracked
    got = {r.term: r.est_count for r in vocabulary.approx_term_frequencies(
        docs, support=support, error=error).collect()}
    assert {t for t, c in exact.items() if c >= support * n} <= set(got)
    assert all(exact[t] >= (support - error) * n and abs(exact[t] - c) <= error * n
               for t, c in got.items())
    assert vocabulary.approx_term_frequencies(docs.where("false")).count() == 0
