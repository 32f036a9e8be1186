"""Named licenses match a plain scan; notices are found by their words."""

import re

from notetopics.llm import license_scan

NOTICE = license_scan.NOTICES[2][1]


def plain(text):
    """(n_words, sorted places of phrases) by comparing words one by one."""
    words = re.findall(license_scan.GAP.replace("[", "[^", 1)[:-1] + "+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in license_scan.PHRASES.items()
                              for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def scan(spark, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, places string")
    return license_scan.scan_licenses(rows).collect()


def test_phrases_match_a_plain_scan(spark):
    texts = [None, "", " ... ", "mit", "The MIT License", "mit-license, MIT LICENSE; mit licenses",
             "cc by cc by cc", "GNU General Public License / Apache\nLicense", "é cc by É mit licensé",
             "word " * 3000 + "apache license " * 3]
    got = {r.doc_id: (r.n_words, sorted((p.at, p.label) for p in r.phrases)) for r in scan(spark, enumerate(texts))}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_notices_are_found_with_changed_words_and_only_where_they_stand(spark):
    words = NOTICE.split()
    edited = words[:12] + ["really", "quite"] + words[12:20] + words[23:]
    # Made-up texts; the last two rows share an id, as repeated deliveries do.
    texts = [(1, "start here " + NOTICE.upper() + " the end"), (2, "x " * 50 + " ".join(edited)),
             (3, " ".join(words[:15])), (4, " ".join(reversed(words))),
             (5, "plain text without any notice at all"), (5, NOTICE), (None, NOTICE)]
    got = scan(spark, texts)
    found = sorted((str(r.doc_id), r.n_words, [(n.label, n.first_word) for n in r.notices]) for r in got)
    n = len(license_scan.PHRASES and re.findall("[A-Za-z]+", NOTICE))
    assert found == sorted([("1", n + 4, [("mit", 2)]), ("2", n + 49, [("mit", 50)]), ("3", 15, []),
                            ("4", n, []), ("5", 7, []), ("5", n, [("mit", 0)]), ("None", n, [("mit", 0)])])
    shares = {r.doc_id: r.notices[0].share for r in got if r.doc_id in (1, 2)}
    assert shares[1] == 1.0 and 0.9 < shares[2] < 1.0


def test_an_empty_table_gives_no_rows(spark):
    assert scan(spark, []) == []
