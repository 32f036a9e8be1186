"""Outputs match cutting each text by itself, and give the texts back."""

from hashlib import sha256

from notetopics.llm import fill_in_middle


def plain(doc_id, text):
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_plain_cuts_and_restore(spark, monkeypatch):
    texts = ["", None, "a", "é", "<P>", "a<M>b", "<", "<P", ">", "x<Q>y", "𝒳 日本 ß\n\t\x00 end", "ab" * 40_000]
    rows = [(i, texts[i % len(texts)], "x") for i in range(400)] + [(None, "no id"), (7, "again")]
    rows = [(r + ("x",))[:3] for r in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for chunk in (64, 8 << 20):
        monkeypatch.setattr(fill_in_middle, "CHUNK", chunk)
        got = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(df)).collect()
        assert sorted((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got) \
            == sorted((str(i), *plain(i, t)) for i, t, _ in rows)
        assert sorted((str(r.doc_id), r.restored) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.with_restored(fill_in_middle.fill_in_middle(df)).collect() == []
