from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from notetopics.functions import text as T


def _tokens(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return [r[0] for r in df.orderBy("id").select(expr).collect()]


def test_tokenize_and_length_filter(spark):
    texts = ["Patient's X-ray: PNEUMONIA, 500mg aspirin2daily", "Größe naïve cœur",
             "İSTANBUL", "", None]
    got = _tokens(spark, texts, T.filter_short_tokens(T.tokenize("text")))
    assert got == [["patient", "pneumonia", "aspirin", "daily"], ["größe", "naïve"],
                   ["stanbul"], [], []]


def test_tokenize_keeps_order_repeats_and_splits_on_non_letters(spark):
    got = _tokens(spark, ["Aspirin81mg for the murmur, MURMUR"], T.tokenize("text"))
    assert got == [["aspirin", "mg", "for", "the", "murmur", "murmur"]]


def test_length_counts_code_points(spark):
    # Four letters outside the basic plane plus one more make five code points.
    word = "\U0001D49C\U0001D49E\U0001D4A2\U0001D4A5a"
    got = _tokens(spark, [f"{word} abcd"], T.filter_short_tokens(T.tokenize("text")))
    assert got == [[word]]


def test_flatten_newlines(spark):
    got = _tokens(spark, ["a\r\n\r\nb\nc\rd\te", "\n", "", None], T.flatten_newlines("text"))
    assert got == ["a b c d\te", " ", "", None]


def test_remove_stopwords_keeps_order_and_repeats(spark):
    got = _tokens(spark, ["Patient placed the stent, patient placed"],
                  T.remove_stopwords(T.tokenize("text"), ["patient", "placed"]))
    assert got == [["the", "stent"]]


def test_matches_spark_ml_transformers(spark, data_root):
    notes = spark.read.parquet(f"{data_root}/sf0.01/noteevents.parquet").where(
        F.col("text").isNotNull()).select("row_id", "text").dropDuplicates(["row_id"])
    stop = ["patient", "history", "without", "noted", "under"]
    ours = notes.select("row_id", T.clean_tokens("text", stop).alias("ours"))
    tok = RegexTokenizer(gaps=False, pattern=r"\p{L}+", inputCol="text", outputCol="words",
                         minTokenLength=5)
    rem = StopWordsRemover(stopWords=stop, caseSensitive=False, inputCol="words",
                           outputCol="theirs", locale="en_US")
    theirs = rem.transform(tok.transform(notes)).select("row_id", "theirs")
    # The transformer counts letters outside the basic plane twice; apart
    # from tokens shorter than five code points it lets in, all must agree.
    for row in ours.join(theirs, "row_id").collect():
        assert row.ours == [t for t in row.theirs if len(t) >= 5]
