"""The training-data operators against plain Python versions on small made-up rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from notetopics.llm import (
    jaccard_join,
    language_model,
    mixing,
    packing,
    passages,
    personal_data,
    quality,
    toxicity,
    vector_search,
    warc,
)
from notetopics.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, score string"
# made-up texts; numbers and addresses belong to nobody
TEXTS = ["", None, " \n", "one two", "x@y.zz 1.2.3.4 999.1.1.1 +1 (22) 333-4444, 4111 1111-1111 1111",
         "a b c d e f a b c d e f g\nsame line\nsame line", "É " * 300, "word " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en", "s", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


def test_nearest_equals_all_pairs(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(300, 8))
    v[50:90] = v[50]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    df = spark.createDataFrame([*rows, (300, None), (301, [float("nan")] * 8)],
                               "vec_id long, embedding array<double>")
    whole = np.floor(1024 * v)
    want = set()
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:10]
        want |= {(q, r + 1, int(i), int(score[i])) for r, i in enumerate(order)}
    got = vector_search.nearest(vector_search.whole_vectors(df), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == want


def test_personal_data_spans(docs):
    found = {r.doc_id: [(s.start, s.end, personal_data.KINDS[s.kind]) for s in r.base]
             for r in personal_data.find_personal_data(docs).collect()}
    text = TEXTS[4]
    assert [(text[a:b], k) for a, b, k in found[4]] == [
        ("x@y.zz", "email"), ("1.2.3.4", "ip"), ("+1 (22) 333-4444", "phone"),
        ("4111 1111-1111 1111", "card")]
    assert found[0] == found[1] == []


def test_masked_text_and_columns(docs):
    out = personal_data.masked_documents(docs)
    assert out.columns == docs.columns
    text = next(r.text for r in out.collect() if r.doc_id == 4)
    assert "<EMAIL>" in text and "x@y.zz" not in text


def test_quality_counts(docs):
    for r in quality.judge_documents(docs).collect():
        text = TEXTS[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))


def test_similar_documents_equal_all_pairs(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(60):
        base = random.choices(words, k=random.choice([3, 8, 11, 20, 60, 150]))
        for _ in range(3):
            text = list(base)
            text[random.randrange(len(text))] = random.choice(words)
            rows.append((len(rows), " ".join(text)))
    rows += [(len(rows), None), (len(rows) + 1, "")]
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").split()) else set()
            for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {i: x if g == y else g for i, g in group.items()}
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {tuple(r) for r in got.collect()} == {(i, len(sets[i]), group[i]) for i in sets}


def test_bitmaps_never_differ_more_than_sets():
    rng = np.random.default_rng(4)
    for size in (0, 1, 30, 3000):
        common, more, others = (np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
                                for n in (size, size // 3, 5))
        a, b = np.union1d(common, more), np.union1d(common, others)
        bits = jaccard_join.bitmap(a) ^ jaccard_join.bitmap(b)
        assert len(bits) == jaccard_join.BITMAP
        assert np.unpackbits(bits.view(np.uint8)).sum() <= len(np.setxor1d(a, b))


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_pieces(packing.cut_documents(docs, path)).toPandas()
    for i, text in enumerate(TEXTS):
        mine = pieces[pieces.doc_id == i].drop_duplicates("piece").sort_values("piece")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ordered = pieces.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length.cumsum()
    assert (filled - ordered.length == ordered.offset).all() and filled.max() <= 1024


def test_archive_round_trip(spark):
    pages = [(1, "u", "x WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"), (2, None, None),
             (3, "a\r\nb", "é\r\n\r\n"), (4, "a", "")]
    path = fresh_dir(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    got = {r.page_id: r for r in warc.page_records(warc.read_archive(spark, path)).collect()}
    assert len(got) == 4 and got[4].refers_to == 2 and got[4].record_type == "revisit"
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_passages_are_found_and_others_left(spark):
    random.seed(4)
    words = [f"w{i}" for i in range(3000)]
    passage = random.choices(words, k=60)
    rows = [(i, " ".join(random.choices(words, k=20 * i) + passage + random.choices(words, k=30)))
            for i in range(4)] + [(i, " ".join(random.choices(words, k=200))) for i in range(4, 9)]
    got = passages.repeated_passages(spark.createDataFrame([*rows, (9, None)], "doc_id long, text string"))
    assert {(r.doc_id, r.start, r.end) for r in got.collect()} == {(i, 20 * i, 20 * i + 60) for i in range(4)}


def test_toxicity_learns_invented_words(spark):
    random.seed(5)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("ana", "elo", "iru", "omi", "uta")]
    # "zarquon" is a made-up insult for this test
    rows = [(i, " ".join(random.choices(words, k=20) + ["zarquonly"] * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(200)]
    df = spark.createDataFrame([*rows, (200, None, None)], "doc_id long, text string, toxic int")
    model, _ = toxicity.train(df.drop("toxic"), df.where("doc_id < 150").select("doc_id", "toxic"))
    got = {r.doc_id: r.s >= 0.5 for r in df.select("doc_id", model.score(df.text).alias("s")).collect()}
    assert all(got[i] == (i % 4 == 0) for i in range(200)) and not got[200]


def test_mixing_moves_shares_to_targets(spark):
    rows = [(i, "some words here", "en" if i % 10 else "fr", f"s{i % 2}") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix_documents(df, keep=0.5).toPandas()
    share = got.probability.groupby(got.lang).sum() / got.probability.sum()
    assert 0.14 < share["fr"] < 0.16 and abs(got.probability.mean() - 0.5) < 0.01
    assert mixing.sampled_documents(df, keep=0.5).columns == df.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert jaccard_join.similar_documents(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert quality.judge_documents(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert language_model.score_texts(none, none.doc_id > 0).count() == 0
    assert toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))[1].count() == 0
    assert packing.pack_pieces(packing.cut_documents(
        none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))).count() == 0
