"""Toxic texts found by weak supervision.

Many cheap voters look at each text: lists of insults, words and word stems that
labelled texts show to be toxic, and patterns of how often they occur. A
generative label model estimates each voter's accuracy, and how much voters
repeat one another, from the counts of vote patterns; known labels are one more,
fallible voter. Its posteriors are the labels on which a linear classifier of
the votes is trained, and only that classifier scores texts.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetopics.session import stored
from notetopics.sources.tables import read_table

#: Common English insults, by what they belittle.
INSULTS = {
    "mind": "idiot moron stupid imbecile dumb dimwit fool halfwit dunce",
    "worth": "worthless loser pathetic useless failure nobody",
    "disgust": "disgusting scum trash filth vermin garbage revolting",
    "ridicule": "clown joke laughable buffoon ridiculous",
}
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word stems that are learned beside whole words.
STEMS = range(4, 10)
#: Toxic words and stems that are learned at most; those with the most evidence come first.
LEARNED_TERMS = 2000
#: Labelled texts that words are learned from at most; all labels count for the votes.
LABELLED_TEXTS = 40_000
VOTERS = 10


def _words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def _terms(words: set[str]) -> set[str]:
    """Words and their stems, which are written with a final ``*``."""
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def learn_terms(labelled: DataFrame, least_ratio: float = 12.0) -> list[str]:
    """Words and stems much more frequent in texts labelled toxic than in others.

    ``labelled`` has text and toxic (0 or 1). Equal texts count once, and a term
    needs more evidence the more texts there are, so chance finds none.
    """
    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(_terms(_words(text.as_py())))
                if len(seen[0]) + len(seen[1]) > 400_000:
                    yield from _counted(seen)
                    seen = {0: Counter(), 1: Counter()}
        yield from _counted(seen)

    labelled = stored(labelled.select("text", "toxic").dropDuplicates(["text"]), "labelled")
    total = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = total.get(1, 0) + 1, total.get(0, 0) + 1
    base = toxic / (toxic + clean)
    ratio = (F.col("yes") + 0.5) / toxic / ((F.col("no") + 0.5) / clean)
    n, share = F.col("yes") + F.col("no") + 0.02, (F.col("yes") + 0.01) / (F.col("yes") + F.col("no") + 0.02)
    evidence = n * (share * F.log(share / base) + (1 - share) * F.log((1 - share) / (1 - base)))
    rows = (labelled.mapInArrow(count, "term string, yes long, no long")
            .groupBy("term").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
            .where((ratio >= least_ratio) & (evidence >= float(np.log(toxic + clean)) + 6))
            .orderBy(F.desc(evidence), "term").limit(LEARNED_TERMS).collect())
    return [r.term for r in rows]


def _counted(seen: dict[int, Counter]):
    terms = list(seen[1] | seen[0])
    for at in range(0, len(terms), 50_000):
        part = terms[at:at + 50_000]
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(part, pa.string()),
            "yes": pa.array([seen[1][t] for t in part], pa.int64()),
            "no": pa.array([seen[0][t] for t in part], pa.int64())})


def votes(text: Column, learned: list[str]) -> Column:
    """Votes of all voters on a text, as bits of a whole number; 0 for null and empty texts."""
    lists = [frozenset(v.split()) for v in INSULTS.values()]
    listed, known = frozenset().union(*lists), frozenset(learned)
    heads = frozenset(t[:STEMS[0]] for t in learned if t[-1] == "*")

    @F.pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), dtype=np.int32)
        for i, text in enumerate(texts):
            words = _words(text or "")
            whole, named = words & known, words & listed
            stemmed = {w for w in words if w[:STEMS[0]] in heads
                       and any(w[:n] + "*" in known for n in STEMS if len(w) >= n)}
            if hits := whole | named | stemmed:
                fired = [bool(named & one) for one in lists] + [
                    bool(whole), bool(stemmed), len(hits) > 1, len(hits) > 2, len(hits) > 4,
                    len(hits) * 100 > len(words)]
                out[i] = sum(1 << j for j, f in enumerate(fired) if f)
        return pd.Series(out)

    return vote(text)


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(VOTERS) & 1).astype(float)


def label_model(patterns: np.ndarray, label: np.ndarray, n: np.ndarray,
                rounds: int = 50) -> np.ndarray:
    """Posterior of being toxic for each vote pattern.

    ``label`` is 1, 0 or -1 (unknown) and votes too; ``n`` counts the texts.
    Voters that agree more than their accuracies explain share their weight.
    """
    v = _bits(patterns)
    known = label >= 0
    post = np.clip((v.sum(axis=1) > 0) * 0.9, 0.02, 0.9)
    for _ in range(rounds):
        weight = np.stack([n * (1 - post), n * post])
        size = weight.sum(axis=1)
        rate = (weight @ v + [[0.5], [2.0]]) / (size[:, None] + [[50.0], [4.0]])
        spread = v[None] - rate[:, None, :]
        joint = np.einsum("ci,cij,cik->jk", weight, spread, spread)
        scale = np.sqrt(np.maximum(np.diag(joint), 1e-9))
        together = np.clip(joint / np.outer(scale, scale), 0, 1)
        share = 1 / np.maximum(together.sum(axis=1), 1)
        said = np.stack([(w[known] @ (label[known] == 1) + a) / (w[known].sum() + b)
                         for w, a, b in zip(weight, (1, 9), (20, 10), strict=True)])
        odds = np.log(size[1] + 1) - np.log(size[0] + 1)
        odds = odds + v @ (share * np.log(rate[1] / rate[0])) + (1 - v) @ (
            share * np.log((1 - rate[1]) / (1 - rate[0])))
        odds += np.where(label == 1, np.log(said[1] / said[0]), 0)
        odds += np.where(label == 0, np.log((1 - said[1]) / (1 - said[0])), 0)
        post = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return post


def linear_classifier(patterns: np.ndarray, post: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic regression on the votes, trained on posterior labels; the bias comes last."""
    x = np.column_stack([_bits(patterns), np.ones(len(patterns))])
    w = np.zeros(x.shape[1])
    n = n / max(n.sum(), 1) * 10_000
    ridge = np.append(np.full(VOTERS, 0.5), 1e-6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (post - p)) - ridge * w
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9)
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return w


class ToxicityModel:
    """Learned terms and voter weights; ``score(text)`` is a column from 0 to 1."""

    def __init__(self, terms: list[str], weights: list[float]):
        self.terms, self.weights = terms, weights

    def score_votes(self, pattern: Column) -> Column:
        odds = F.lit(self.weights[-1])
        for j, w in enumerate(self.weights[:-1]):
            odds = odds + F.when(pattern.bitwiseAND(1 << j) != 0, w).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def score(self, text: Column) -> Column:
        return self.score_votes(votes(text, self.terms))


def in_fold(doc_id: Column, folds: int) -> Column:
    """Whether crc32 of the id as text is divisible by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> tuple[ToxicityModel, DataFrame]:
    """The model, and doc_id and pattern (its votes) of every document.

    Only ``labels`` (doc_id, toxic) teaches; a document labelled twice counts as
    toxic if one label says so. Without labels the listed insults alone vote.
    """
    labels = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    some = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    terms = learn_terms(docs.select("doc_id", text).join(F.broadcast(some), "doc_id"))
    voted = stored(docs.select("doc_id", votes(F.col("text").cast("string"), terms)
                               .alias("pattern")), "votes")
    counts = (voted.join(labels, "doc_id", "left").groupBy("pattern", "toxic")
              .agg(F.count("*").alias("n")).collect())  # at most 3 x 2^VOTERS rows
    pattern = np.array([r.pattern for r in counts], dtype=np.int64)
    label = np.array([-1 if r.toxic is None else r.toxic for r in counts], dtype=np.int64)
    n = np.array([r.n for r in counts], dtype=float)
    weights = linear_classifier(pattern, label_model(pattern, label, n), n)
    return ToxicityModel(terms, [float(w) for w in weights]), voted


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by id, never teaches."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~in_fold(F.col("doc_id"), 5))
    model, voted = train(docs, labels)
    score = model.score_votes(F.col("pattern"))
    return voted.select("doc_id", in_fold(F.col("doc_id"), 5).alias("held_out"),
                        score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
