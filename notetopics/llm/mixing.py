"""Mixing sources to target weights by raking.

Token counts per (source, language, topic) cell are scaled in turn to the
wanted marginal of each of the three (iterative proportional fitting), never
above what a cell holds. A cell's scaled tokens over its tokens is the
probability with which each of its documents is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetopics.llm.expressions import SPACE
from notetopics.session import stored
from notetopics.sources.tables import read_table

#: Topic of a text: the first one whose pattern it holds, else "general".
TOPICS = {
    "licence": r"(?i)licensed? under|all rights reserved",
    "credentials": r"(?i)\b(token|password|secret|api_key) *[=:]",
    "contact": r"@[A-Za-z0-9-]+\.|\+[0-9]+ ?\(",
    "table": r"\w \| \w",
}
MARGINS = ("source", "lang", "topic")
CELLS_PER_TASK = 200_000


def topic_of(text: Column) -> Column:
    """The topic of a text by :data:`TOPICS`; "general" for null and empty ones."""
    out = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        out = F.when(F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False)),
                     F.lit(name)).otherwise(out)
    return out


def _features(prefix: str = "") -> dict[str, Column]:
    text = F.col("text").cast("string")
    return {
        f"{prefix}source": F.coalesce(F.col("source").cast("string"), F.lit("")),
        f"{prefix}lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
        f"{prefix}topic": topic_of(text),
        f"{prefix}tokens": F.coalesce(
            F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long"),
    }


def _draw(seed: int) -> Column:
    """A number from 0 up to 1, fixed by the document and the seed."""
    return (F.xxhash64(F.lit(seed), "doc_id", F.length("text")).bitwiseAND((1 << 53) - 1)
            / float(1 << 53))


def cell_probabilities(tokens: DataFrame, keep: float = 0.8, temper: float = 0.8,
                       rounds: int = 8, targets: DataFrame | None = None) -> DataFrame:
    """Sampling probability of each (source, lang, topic) cell.

    ``tokens`` has the three categories and tokens. ``keep`` is the share of
    all tokens to sample. ``targets`` (margin, category, share) states the
    wanted shares; without it each margin's own shares are tempered, raised to
    ``temper`` and scaled to 1, which lifts rare categories. Cells without
    tokens have probability 1.
    """
    cells = stored(tokens.groupBy(*MARGINS).agg(F.sum("tokens").cast("double").alias("held")),
                   "cells")
    # cells are few beside documents; each task takes many, so most rounds need no shuffle
    cells = cells.coalesce(1 + cells.count() // CELLS_PER_TASK)
    totals = cells.agg(F.sum("held").alias("_all"))
    for margin in MARGINS:
        if targets is None:
            share = F.pow(F.sum("held"), F.lit(temper)).alias("_share")
            whole = cells.groupBy(margin).agg(share).agg(F.sum("_share").alias(f"_all_{margin}"))
            totals = totals.crossJoin(F.broadcast(whole))
    cells = cells.crossJoin(F.broadcast(totals))
    for margin in MARGINS:
        if targets is None:
            share = F.pow(F.sum("held").over(Window.partitionBy(margin)), F.lit(temper))
            cells = cells.withColumn(f"want_{margin}", share / F.col(f"_all_{margin}"))
        else:
            wanted = targets.where(F.col("margin") == margin).select(
                F.col("category").alias(margin), F.col("share").alias(f"want_{margin}"))
            cells = cells.join(wanted, margin, "left").fillna(0.0, [f"want_{margin}"])
    cells = (cells.withColumn("budget", keep * F.col("_all"))
             .withColumn("kept", F.col("held") * keep))
    for _ in range(rounds):
        for margin in MARGINS:
            now = F.sum("kept").over(Window.partitionBy(margin))
            scaled = F.when(now > 0, F.col("kept") * F.col(f"want_{margin}") * F.col("budget") / now)
            cells = cells.withColumn("kept", F.least("held", F.coalesce(scaled, F.lit(0.0))))
    return cells.select(*MARGINS, F.when(F.col("held") > 0, F.col("kept") / F.col("held"))
                        .otherwise(1.0).alias("probability"))


def mix_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """Every document with its category, probability and whether it is sampled.

    A null source or language is the category "". Repeated rows are sampled
    together; a null or empty text counts no tokens. Columns of ``docs`` other
    than doc_id, text, lang and source are ignored.
    """
    rows = stored(docs.select(F.col("doc_id"), _draw(seed).alias("draw"),
                              *[c.alias(n) for n, c in _features().items()]), "mix")
    # the three categories decide the size of this table, not the documents
    cells = cell_probabilities(rows, **options)
    return rows.join(cells, list(MARGINS)).select(
        "doc_id", *MARGINS, "tokens", "probability",
        (F.coalesce(F.col("draw"), F.lit(0.0)) < F.col("probability")).alias("sampled"))


def sampled_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The sampled rows of ``docs``, with all their columns."""
    cells = cell_probabilities(docs.select(*[c.alias(n) for n, c in _features().items()]),
                               **options)
    cells = cells.toDF(*[f"_mix_{c}" for c in cells.columns])
    names = [f"_mix_{m}" for m in MARGINS]
    features = {n: c for n, c in _features("_mix_").items() if n in names}
    return (docs.withColumns(features).withColumn("_mix_draw", _draw(seed)).join(cells, names)
            .where(F.coalesce(F.col("_mix_draw"), F.lit(0.0)) < F.col("_mix_probability"))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the probability that rakes the corpus to tempered shares."""
    return mix_documents(read_table(spark, data_dir, "documents"))
