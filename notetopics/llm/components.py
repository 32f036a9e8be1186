"""Helpers for joins: connected components, and broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notetopics.session import discard, stored


#: Numbers that are sent to every task at most, about 30 MB; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def sized_broadcast(keys: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """``keys``, a stored table of narrow rows, marked for broadcast if it has few."""
    return F.broadcast(keys) if keys.count() <= most else keys


def components(links: DataFrame) -> DataFrame:
    """node and component: the smallest node each node reaches over ``links`` (a, b).

    Every round takes the smallest label among neighbours and then the label of
    that label, which doubles the distance labels travel. Only nodes with a link
    are returned.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct()
                  .toDF("node", "other"), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")),
                    "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("seen")), "other")
                .groupBy("node").agg(F.min("seen").alias("seen")).join(labels, "node")
                .select("node", F.col("component").alias("last"),
                        F.least("component", "seen").alias("near")))
        far = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        jumped = stored(near.join(far, "near").select(
            "node", F.least("near", "far").alias("component"), "last"), "labels")
        discard(labels)
        labels = jumped
        if jumped.where("component < last").isEmpty():
            discard(both)
            return jumped.select("node", "component")
