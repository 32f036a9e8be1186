import csv
import io

import pytest

from notetopics.sources import corpus_files as cf
from notetopics.sources.exports import parse_note_exports, parse_raw_notes
from notetopics.sources.stopwords import parse_stopword_lines


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)],
                                 "line_no long, line string")


def python_fields(line):
    """Reference split of one line: (status, fields) by the corpus CSV rules."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return "unparsable", None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                break
            fields.append("".join(buf))
            i = k + 1
            if i < n and line[i] != ",":
                return "unparsable", None
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return "ok", fields
        i += 1


def test_malformed_entity_lines(spark):
    lines = ['1,"alpha, ""bravo"", charlie"', "2,too,many", "3", "4,", '5,""',
             "abc,badid", "6,plain"]
    df = cf.parse_entity_corpus(_lines(spark, lines))
    rows = sorted(df.collect())
    assert [tuple(r) for r in rows] == [(1, 'alpha, "bravo", charlie'), (4, None), (5, None),
                                        (6, "plain")]
    assert df.count() == 4
    assert df.select("subject_id").count() == 4


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_entity_lines_match_reference_split(spark, data_root, sf):
    lines = spark.read.parquet(f"{data_root}/{sf}/entity_corpus_lines.parquet")
    got = {r.line_no: r for r in cf.classify_entity_lines(lines).collect()}
    for r in lines.collect():
        status, fields = python_fields(r.line)
        row = got[r.line_no]
        if status == "unparsable":
            assert row.reason == "unparsable", r.line[:80]
        elif len(fields) != 2:
            assert row.reason == "field_count", r.line[:80]
        else:
            try:
                ok = -2**63 <= int(fields[0].strip(" \t")) < 2**63
            except ValueError:
                ok = False
            assert row.reason == (None if ok else "bad_id"), r.line[:80]
            if ok:
                assert row.text == (fields[1] or None)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_note_lines_match_reference_split(spark, data_root, sf):
    lines = spark.read.parquet(f"{data_root}/{sf}/note_corpus_lines.parquet")
    got = {r.line_no: r for r in cf.classify_note_lines(lines).collect()}
    kinds = set()
    for r in lines.collect():
        row = got[r.line_no]
        status, fields = python_fields(r.line)
        if r.line == "":
            assert row.reason == "blank"
        elif status == "unparsable":
            assert row.reason == "unparsable"
        else:
            fields = fields + [""] * 3
            assert row.text == (fields[2] or None)
            kinds.add(row.reason)
    assert None in kinds and "bad_id" in kinds


def test_quarantine_and_reader_cover_every_line(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/entity_corpus_lines.parquet")
    kept = cf.parse_entity_corpus(lines).count()
    dropped = cf.entity_corpus_quarantine(lines).count()
    assert kept + dropped == lines.count()


def test_exports_match_python_csv(spark, data_root):
    bodies = spark.read.parquet(f"{data_root}/sf0.01/note_exports.parquet")
    got = sorted((r.row_id, r.text) for r in parse_raw_notes(bodies).collect())
    want = []
    for r in bodies.collect():
        records = list(csv.reader(io.StringIO(r.body, newline="")))
        header = [h.upper() for h in records[0]]
        for rec in records[1:]:
            if not rec:
                continue
            values = dict(zip(header, rec))
            want.append((int(values["ROW_ID"]), values["TEXT"] or None))
    assert got == sorted(want)


def test_export_types_and_missing_header(spark):
    body = ("row_id,Subject_ID,CHARTDATE,CHARTTIME,TEXT\r\n"
            '7,9,2130-01-02,2130-01-02 03:04:05,"two\r\nlines, ""quoted"""\r\n'
            'x,9,2130-02-30,,""\n'
            "8,,2130-01-03,bad,plain")
    df = spark.createDataFrame([("f.csv", body)], "file_name string, body string")
    rows = sorted(parse_note_exports(df).collect(), key=lambda r: r.row_id)
    assert [r.row_id for r in rows] == [7, 8]
    assert rows[0].text == 'two\r\nlines, "quoted"'
    assert str(rows[0].charttime) == "2130-01-02 03:04:05"
    assert rows[1].subject_id is None and rows[1].charttime is None and rows[1].hadm_id is None
    bad = spark.createDataFrame([("g.csv", "A,B\n1,2\n")], "file_name string, body string")
    with pytest.raises(Exception):
        parse_note_exports(bad).collect()


def test_stopword_lines(spark):
    lines = ["Patient", "placed", "the", "can't", "placed", "", "   ", '"Quoted"', "is,note"]
    words = sorted(r.word for r in parse_stopword_lines(_lines(spark, lines)).collect())
    assert words == ["   ", "can't", "is", "patient", "placed", "quoted", "the"]
