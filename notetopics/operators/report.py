"""The plain-text topic report.

Layout: a first line ``<k> topics:``; then for every topic a heading
``TOPIC <i>`` (the main job's report adds one trailing space), one
``<term><TAB><weight>`` line per top term in rank order, and a rule of
``=`` characters (80 in the main job's report, 10 in the console report).
Weights print as JVM doubles do (``0.0123``, ``1.234E-4``), which is what
Spark's cast of a double to a string gives. The report is at most
k * (n + 2) + 1 lines, so numbering it with one global window is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the rule that closes each topic in the main job's report.
MAIN_RULE_WIDTH = 80

# Width of the rule in the console report of the note-level job.
CONSOLE_RULE_WIDTH = 10


def format_topic_report(top_terms: DataFrame, k: int, rule_width: int = MAIN_RULE_WIDTH,
                        heading_space: bool = True) -> DataFrame:
    """``line_no, line`` of the report for ``top_terms`` (topic, rank, term, weight)."""
    spark = top_terms.sparkSession
    topics = spark.range(k).select(F.col("id").cast("int").alias("topic"))
    suffix = " " if heading_space else ""
    first = spark.range(1).select(F.lit(-1).alias("topic"), F.lit(0).alias("part"),
                                  F.lit(0).alias("rank"),
                                  F.lit(f"{k} topics:").alias("line"))
    headings = topics.select("topic", F.lit(0).alias("part"), F.lit(0).alias("rank"),
                             F.concat(F.lit("TOPIC "), F.col("topic").cast("string"),
                                      F.lit(suffix)).alias("line"))
    terms = top_terms.select(F.col("topic").cast("int").alias("topic"), F.lit(1).alias("part"),
                             F.col("rank").cast("int").alias("rank"),
                             F.concat(F.col("term"), F.lit("\t"),
                                      F.col("weight").cast("string")).alias("line"))
    rules = topics.select("topic", F.lit(2).alias("part"), F.lit(0).alias("rank"),
                          F.lit("=" * rule_width).alias("line"))
    lines = first.unionByName(headings).unionByName(terms).unionByName(rules)
    order = Window.orderBy("topic", "part", "rank")
    return lines.select(F.row_number().over(order).cast("int").alias("line_no"), "line")
