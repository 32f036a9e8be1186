"""Quality rules: robust multivariate outliers per language and source.

Every text is a vector of transformed statistics. For each language and source
the minimum-covariance-determinant estimate describes the bulk of its texts:
mean and covariance are taken over the texts nearest to the last estimate until
they settle. Texts whose Mahalanobis distance from the bulk is too large are
rejected. Everything is SQL expressions and aggregations over narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetopics.llm.expressions import SPACE, let, total, words
from notetopics.session import stored
from notetopics.sources.tables import read_table

WINDOW = 5
#: Transformed statistics and the least deviation assumed for each, so that a
#: source whose texts are all alike does not reject the first that differs.
STATISTICS = {"log_words": 0.8, "word_length": 0.8, "symbols": 0.15, "capitals": 0.12,
              "marks": 0.15, "repeats": 0.1}
#: Median of the chi-squared distribution with as many degrees as statistics.
CHI2_MEDIAN = 5.348
#: Its 99.5 % quantile: texts farther away do not belong to the bulk.
CHI2_LIMIT = 18.548
PEERS = ("_lang", "_source")


def repeated_words(w: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""
    hashes = F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: F.coalesce(
                F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
            return let(F.sort_array(F.transform(twice, lambda x: x["i"])), lambda at: total(
                F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(
                    F.get(at, i + 1) - x, F.lit(WINDOW))).cast("double"))))

        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(ordered, repeated))

    return F.coalesce(let(hashes, covered), F.lit(0.0)).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of each text, beside its id, language and source.

    A null text counts as empty; a null language or source is a value of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.regexp_like(x, F.lit(f"[^{SPACE}]")))
    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("_lang"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"),
                       text.alias("text"))
    counted = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    return rows.select(
        "doc_id", *PEERS, counted.alias("c"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[!?;:=]")).alias("n_marks")).select("*", "c.*").drop("c")


def _statistics() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "log_words": F.log1p(F.col("n_words").cast("double")),
        "word_length": F.sqrt(F.col("word_chars") / n),
        "symbols": F.sqrt(F.col("n_symbols") / n),
        "capitals": F.sqrt(F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))),
        "marks": F.sqrt(F.col("n_marks") / n),
        "repeats": F.col("n_repeat_words") / n,
    }


def _with_factor(groups: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of each group's covariance, one entry at a time."""
    names = list(STATISTICS)
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum(
                (F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}")
            groups = groups.withColumn(f"l_{i}_{j}", value)
    return groups.drop(*[c for c in groups.columns if c.startswith("c_")])


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with d2, the squared distance from the estimate of their group."""
    out = rows.join(groups, list(PEERS))
    for i, name in enumerate(STATISTICS):
        solved = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - solved) / F.col(f"l_{i}_{i}"))
    d2 = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(STATISTICS))), F.lit(0.0))
    return out.select(*rows.columns, d2.alias("d2"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance factor of each group; the least deviations are added."""
    names = list(STATISTICS)
    means = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)]
    covariances = [
        (F.covar_pop(a, names[j]) + (STATISTICS[a] ** 2 if i == j else 0)).alias(f"c_{i}_{j}")
        for i, a in enumerate(names) for j in range(i + 1)]
    return stored(_with_factor(rows.groupBy(*PEERS).agg(*means, *covariances)), "estimate")


def outlier_distances(counts: DataFrame, least_texts: int = 100, bulk: float = 0.75,
                      steps: int = 3) -> DataFrame:
    """``counts`` with d2, the robust squared distance from texts of the same peers.

    Peers are texts of one language and source; groups below ``least_texts`` are
    estimated together. The first estimate takes the texts nearest to the group's
    medians; each step then takes the ``bulk`` nearest to the last estimate. Distances
    are scaled so that their median is that of normal data; where most texts of a
    group are alike the median is 0, and distances stay as they are.
    """
    sizes = counts.groupBy(*PEERS).agg(F.count("*").alias("_n"))
    pooled = F.col("_n") < least_texts
    rows = counts.join(sizes, list(PEERS)).select(
        "*", *[c.alias(n) for n, c in _statistics().items()]).withColumns(
        {p: F.when(pooled, "*").otherwise(F.col(p)) for p in PEERS}).drop("_n")
    rows = stored(rows, "statistics")
    medians = rows.groupBy(*PEERS).agg(*[F.percentile_approx(n, 0.5).alias(f"m_{n}") for n in STATISTICS])
    off = sum((F.pow((F.col(n) - F.col(f"m_{n}")) / s, 2) for n, s in STATISTICS.items()), F.lit(0.0))
    near = rows.join(medians, list(PEERS)).select(*rows.columns, off.alias("d2"))
    for _ in range(steps):
        limit = near.groupBy(*PEERS).agg(F.percentile_approx("d2", bulk, 1000).alias("_limit"))
        groups = _estimate(near.join(limit, list(PEERS)).where(F.col("d2") <= F.col("_limit")))
        near = _distances(rows, groups)
    middle = near.groupBy(*PEERS).agg(F.percentile_approx("d2", 0.5, 1000).alias("_middle"))
    return near.join(middle, list(PEERS)).withColumn(
        "d2", F.col("d2") * F.least(F.lit(1.0), F.try_divide(F.lit(CHI2_MEDIAN), "_middle"))).drop("_middle")


def judge_documents(docs: DataFrame, limit: float = CHI2_LIMIT) -> DataFrame:
    """Counts, base_failed, d2 and kept of every row of ``docs``.

    base_failed: fewer than 10 words, or more than a fifth of them in repeated
    windows. Texts that pass are kept unless d2 exceeds ``limit``. Repeated rows are
    judged alike; columns other than doc_id, text, lang and source are ignored.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return outlier_distances(text_counts(docs)).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("d2") <= limit))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "d2")
