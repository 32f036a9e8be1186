"""Raw notes: removing redelivered rows and picking documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_notes(notes: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per note id.

    Redelivered rows share the id and are identical in every column, so any
    copy will do. This is an aggregation, sorted by id, with a map-side partial step, so
    even one id delivered a huge number of times collapses before the
    shuffle. The result is hash-partitioned by ``key``, which later per-note
    aggregations reuse without another shuffle.
    """
    return notes.dropDuplicates([key])


def select_documents(df: DataFrame, id_col: str = "row_id", text_col: str = "text") -> DataFrame:
    """The id and text columns as ``doc_id`` and ``text``; nothing else."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
