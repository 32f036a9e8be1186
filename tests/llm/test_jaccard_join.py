"""Groups equal those of comparing all pairs, for sets near the limit with much in common."""

import random

from notetopics.llm import jaccard_join


def plain_groups(rows, n, percent):
    sets = {i: {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} for i, w in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {i: x if g == y else g for i, g in group.items()}
    return group


def test_groups_match_all_pairs_near_the_limit(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(4000)]
    common = rng.choices(words, k=60)  # a passage that every second text holds
    rows = []
    for base in range(60):
        text = rng.choices(words, k=rng.choice([20, 90, 300])) + common * (base % 2)
        for _ in range(5):
            near = list(text)
            # each changed word changes n of the runs, so these copies lie on both sides of the limit
            for i in rng.sample(range(len(near)), round(len(near) * rng.uniform(0.005, 0.035))):
                near[i] = rng.choice(words)
            rows.append((len(rows), near))
    for n, percent in ((5, 80), (4, 85)):
        want = plain_groups(rows, n, percent)
        assert 60 < len(set(want.values())) < 290
        docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
        got = jaccard_join.similar_documents(docs, n, percent).collect()
        assert {r.doc_id: r.component_id for r in got} == want
