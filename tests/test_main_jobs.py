"""The patient-level and the note-level job over small corpus files."""

import re
from collections import Counter

import pytest

from notetopics.plans import main_job, worksheet
from notetopics.sources import sinks

# Made-up patient lines: patient 1 has two records, one of them delivered twice.
LINES = ['1,"amber birch cedar amber"', "2,cedar delta delta", "1,birch ember", '1,"amber birch cedar amber"',
         "3,", "4,amber the cedar", "x,amber amber", '5,"amber', "6,ember fjord ember birch"]


@pytest.fixture()
def corpus(spark, tmp_path):
    """A folder with the corpus and stop-word tables of both jobs."""
    lines = spark.createDataFrame(list(enumerate(LINES, 1)), "line_no long, line string")
    lines.write.parquet(str(tmp_path / "entity_corpus_lines.parquet"))
    notes = [(i, re.sub(r"^([^,]*),", rf"\g<1>{i},7,", line)) for i, line in enumerate(LINES, 1)]
    spark.createDataFrame(notes, "line_no long, line string").write.parquet(
        str(tmp_path / "note_corpus_lines.parquet"))
    spark.createDataFrame([(1, "Delta")], "line_no long, line string").write.parquet(
        str(tmp_path / "stopword_lines.parquet"))
    return str(tmp_path)


def test_repeated_lines_count_once_and_records_of_a_patient_add_up(spark, corpus):
    bow = main_job.entity_bag_of_words(main_job.entity_lines(spark, corpus), ["delta"])
    terms = {r.term_id: r.term for r in bow.vocab.collect()}
    got = {(r.doc_id, terms[r.term_id]): r.cnt for r in bow.counts().collect()}
    texts = {1: "amber birch cedar amber birch ember", 2: "cedar", 4: "amber cedar", 6: "ember fjord ember birch"}
    assert got == {(i, w): n for i, t in texts.items() for w, n in Counter(t.split()).items()}


def test_the_main_job_and_its_outputs_agree(spark, corpus):
    top = main_job.entity_topics_em(spark, corpus)
    assert top.columns == ["topic", "rank", "term_id", "term", "weight"]
    rows = sorted(top.collect(), key=lambda r: (r.topic, r["rank"]))
    assert [(r.topic, r["rank"]) for r in rows] == [(t, i) for t in range(3) for i in range(1, 6)]
    report = [r.line for r in main_job.entity_topic_report(spark, corpus).orderBy("line_no").collect()]
    assert report[0] == "3 topics:"
    assert [line.split("\t")[0] for line in report if "\t" in line] == [r.term for r in rows]
    topics = main_job.entity_doc_topics_em(spark, corpus).collect()
    assert sorted({r.doc_id for r in topics}) == [1, 2, 4, 6] and len(topics) == 12
    best = {r.topic: r for r in main_job.entity_top_docs_em(spark, corpus).collect()}
    for t in range(3):
        share = max(r.weight for r in topics if r.topic == t)
        assert best[t].weight == pytest.approx(share)
    counts = {r.output: r.rows for r in main_job.run_topic_job_outputs(spark, corpus).collect()}
    assert counts == {sinks.TOPICS: len(report), sinks.TOP_TOPICS_PER_DOC: 12, sinks.TOP_DOCS_PER_TOPIC: 3}


def test_the_online_jobs_rank_the_terms_of_their_corpus(spark, corpus):
    for job in (main_job.entity_topics_online, worksheet.note_topics_online):
        rows = job(spark, corpus).collect()
        assert {r.term for r in rows} == {"amber", "birch", "cedar", "ember", "fjord"}
        assert all(abs(sum(r.weight for r in rows if r.topic == t) - 1) < 1e-9 for t in range(3))
    report = worksheet.online_topic_report(spark, corpus).orderBy("line_no").collect()
    assert report[0].line == "3 topics:" and len(report) == 1 + 3 * 7
