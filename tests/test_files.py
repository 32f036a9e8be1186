import os

from pyspark.sql import functions as F

from notetopics.session import discard, stored
from notetopics.sources import sinks
from notetopics.sources.corpus_files import parse_note_corpus


def test_corpus_fields_are_quoted_where_white_space_or_marks_need_it(spark, scratch):
    texts = ["plain words", " lead", "trail ", "a,b", 'say "x"', "", None, "tab\t", " wide"]
    rows = spark.createDataFrame(list(enumerate(texts)), "row_id long, text string").select(
        "row_id", F.lit(7).alias("subject_id"), "text")
    sinks.write_corpus(rows.coalesce(1), f"{scratch}/corpus")
    lines = spark.read.text(f"{scratch}/corpus").withColumnRenamed("value", "line")
    assert [r.line.split(",", 2)[2] for r in lines.collect()] == [
        "plain words", '" lead"', '"trail "', '"a,b"', '"say ""x"""', '""', "", '"tab\t"',
        '" wide"']
    back = {r.doc_id: r.text for r in parse_note_corpus(lines).collect()}
    assert back == {i: t or None for i, t in enumerate(texts)}


def test_only_stored_tables_are_discarded(spark, scratch):
    kept = spark.range(3)
    kept.write.parquet(f"{scratch}/kept")
    read = spark.read.parquet(f"{scratch}/kept")
    table = stored(kept.groupBy("id").count(), "small")
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    discard(read, table.select("id"))
    assert table.count() == 3 and read.count() == 3
    discard(table)
    assert not os.path.exists(folder)
    assert read.count() == 3
