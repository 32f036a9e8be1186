import random

import pytest

from notetopics.functions.numbers import parse_long
from notetopics.sources import exports

HEADER = "ROW_ID,SUBJECT_ID,TEXT"


def line_end(body, i):
    """Length of the line end at position i, or None where the line goes on."""
    if i >= len(body):
        return 0
    if body.startswith("\r\n", i):
        return 2
    return 1 if body[i] == "\n" or body[i:] == "\r" else None


def python_records(body):
    """(raw record, readable) of every record, found character by character."""
    out, i = [], 0
    while i < len(body):
        start, good = i, True
        while True:
            if body[i:i + 1] == '"':
                i += 1
                while i < len(body) and (body[i] != '"' or body[i + 1:i + 2] == '"'):
                    i += 1 if body[i] != '"' else 2
                if i >= len(body):
                    raw = body[start:]
                    for end in ("\r\n", "\n", "\r"):
                        if raw.endswith(end):
                            raw = raw[:-len(end)]
                            break
                    return out + [(raw, False)]
                i += 1
                good = body[i:i + 1] == "," or line_end(body, i) is not None
            if good:
                while line_end(body, i) is None and body[i] != ",":
                    i += 1
            if not good or body[i:i + 1] != ",":
                break
            i += 1
        while line_end(body, i) is None:
            i += 1
        if i > start:
            out.append((body[start:i], good))
        i += line_end(body, i)
    return out


@pytest.fixture(scope="module")
def bodies():
    """Made-up files of short random pieces, most with broken quoting somewhere."""
    rng = random.Random(5)
    pieces = ['"', '""', ",", "\n", "\r\n", "\r", "a", "12", ' "x', '"b\nc"', '"d,e"', '"f""g"', "\n7,8,"]
    return [HEADER + "\n" + "".join(rng.choices(pieces, k=rng.randint(0, 24))) for _ in range(400)]


def expected(bodies):
    return sorted((i, no, *record) for i, body in enumerate(bodies)
                  for no, record in enumerate(python_records(body)) if no)


def found(records, name=lambda r: r.file_name):
    unparsable = {(r.file_name, r.record_no) for r in exports.unloadable_records(records).collect()
                  if r.reason == "unparsable"}
    return sorted((name(r), r.record_no, r.record, (r.file_name, r.record_no) not in unparsable)
                  for r in records.collect())


def test_records_of_bodies_match_a_character_scan(spark, bodies):
    table = spark.createDataFrame(list(enumerate(bodies)), "file_name int, body string")
    assert found(exports.body_records(table)) == expected(bodies)


def test_records_of_files_read_in_many_splits_match_a_character_scan(spark, bodies, tmp_path):
    some = bodies[:60]
    for i, body in enumerate(some):
        (tmp_path / f"{i}.csv").write_bytes(body.encode())
    settings = {"spark.sql.files.maxPartitionBytes": "16", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        records = exports.file_records(spark, str(tmp_path))
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert found(records, lambda r: int(r.file_name.split("/")[-1][:-4])) == expected(some)


def test_every_record_is_loaded_or_listed_once(spark, bodies):
    table = spark.createDataFrame(list(enumerate(bodies)), "file_name int, body string")
    records = exports.body_records(table)
    listed = exports.unloadable_records(records)
    assert exports.raw_notes(records).count() + listed.count() == records.count()
    assert {r.reason for r in listed.collect()} == {"unparsable", "bad_id"}


def test_text_after_an_unclosed_quote_is_no_note(spark):
    # The lines after the open quote are made-up note text that looks like records.
    body = HEADER + '\n1,5,"fine"\n2,5,"open\n3,5,looks like a record\n4,5,another\n'
    table = spark.createDataFrame([("f", body)], "file_name string, body string")
    assert [tuple(r) for r in exports.parse_raw_notes(table).collect()] == [(1, 5, "fine")]
    bad, = exports.unloadable_records(exports.body_records(table)).collect()
    assert (bad.record_no, bad.reason) == (2, "unparsable")
    assert bad.record == '2,5,"open\n3,5,looks like a record\n4,5,another'


def test_an_id_with_a_line_break_is_no_number(spark):
    row = spark.createDataFrame([("12\n",)], "v string").select(parse_long("v").alias("n")).first()
    assert row.n is None


def test_a_file_without_records_gives_none(spark):
    table = spark.createDataFrame([("f", HEADER)], "file_name string, body string")
    assert exports.body_records(table).count() == 0
