import os

import pytest
from pyspark.sql import functions as F

from notetopics.operators import em
from notetopics.operators.report import format_topic_report
from notetopics.plans import em_jobs
from notetopics.plans.main_job import parse_job_arguments
from notetopics.sources import sinks


def _top_terms(spark):
    rows = [(t, r, f"term{t}{r}", 0.1 / r if r < 10 else 1.234e-4) for t in range(3)
            for r in range(1, 11)]
    return spark.createDataFrame(rows, "topic int, rank int, term string, weight double")


def test_main_report_layout(spark):
    lines = [r.line for r in format_topic_report(_top_terms(spark), 3).orderBy("line_no").collect()]
    assert len(lines) == 37
    assert lines[0] == "3 topics:"
    assert lines[1] == "TOPIC 0 "
    assert lines[2] == "term01\t0.1"
    assert lines[11] == "term010\t1.234E-4"
    assert lines[12] == "=" * 80
    assert lines[13] == "TOPIC 1 "


def test_console_report_layout(spark):
    report = format_topic_report(_top_terms(spark), 3, rule_width=10, heading_space=False)
    lines = [r.line for r in report.orderBy("line_no").collect()]
    assert lines[1] == "TOPIC 0" and lines[12] == "=" * 10 and len(lines) == 37


def test_report_file_round_trip(spark, scratch):
    path = f"{scratch}/topics"
    report = format_topic_report(_top_terms(spark), 3)
    sinks.write_topic_report(report, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        content = fh.read()
    assert content.endswith("=" * 80 + "\n") and not content.endswith("\n\n")
    back = sinks.read_topic_report(spark, path).orderBy("line_no").collect()
    assert [r.line for r in back] == [r.line for r in report.orderBy("line_no").collect()]


def _tiny_model(spark):
    rows = [(i, (i % 3) * 2 + j, 1 + j) for i in range(12) for j in range(2)]
    counts = spark.createDataFrame(rows, "doc_id long, term_id int, cnt long")
    vocab = spark.createDataFrame([(i, f"w{i}", 1) for i in range(6)],
                                  "term_id int, term string, term_count long")
    return em.lda_em(counts, vocab, k=3, max_iter=2, vocab_size=6)


def test_outputs_refuse_existing_and_overwrite_only_their_folders(spark, scratch):
    model = _tiny_model(spark)
    root = f"{scratch}/out"
    spark.createDataFrame([("keep me",)], "line string").write.text(f"{root}/keep")
    em_jobs.write_model_outputs(model, root)
    with pytest.raises(FileExistsError):
        em_jobs.write_model_outputs(model, root)
    em_jobs.write_model_outputs(model, root, overwrite=True)
    counts = {r.output: r.rows for r in em_jobs.output_row_counts(spark, root, ("keep",)).collect()}
    assert counts == {"topics": 3 * (6 + 2) + 1, "topTopicsPerDoc": 36, "topDocsPerTopic": 3,
                      "keep": 1}
    per_doc = spark.read.parquet(f"{root}/topTopicsPerDoc")
    assert dict(per_doc.dtypes) == {"doc_id": "bigint", "rank": "int", "topic": "int",
                                    "weight": "double"}
    sums = per_doc.groupBy("doc_id").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


@pytest.mark.parametrize("args", [["3", "10", "/tmp/x"], ["1", "10", "/tmp/x", "s"],
                                  ["3", "0", "/tmp/x", "s"], ["three", "10", "/tmp/x", "s"]])
def test_job_arguments_are_checked(args):
    with pytest.raises(ValueError):
        parse_job_arguments(args)
