"""Exact nearest vectors by inner product with a vector-approximation file.

Vectors are kept in blocks beside one-byte cells per component. A scan of the
cells bounds every inner product from both sides and leaves few candidates per
query. Exact vectors are then read in the order of their bounds: first as many
as results are asked for, then only those whose bound still reaches the worst
of these. The result equals that of comparing all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetopics.session import stored
from notetopics.sources.tables import read_table

BLOCK = 4096
QUERY_BLOCK = 256
CELLS = 256


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and v = floor(scale * component) for vectors with finite components.

    Rows with a null id, a null vector or a null, infinite or NaN component
    take no part. Repeated rows count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(finite).select(F.col("vec_id").cast("long"), whole.alias("v")).distinct())


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length; shorter vectors continue with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(1, sizes.max(initial=1))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocks(rows: int, cells: bool):
    """Groups a task's vectors into blocks of ``rows``."""
    def build(batches):
        held, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                held.append(batch.slice(at, rows))
                n += held[-1].num_rows
                if n >= rows:
                    yield _block(held, cells)
                    held, n = [], 0
        if n:
            yield _block(held, cells)
    return build


def _block(held: list[pa.RecordBatch], cells: bool) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    ids = table["vec_id"].to_numpy().astype("<i8")
    v = _matrix(table["v"].combine_chunks() if table["v"].num_chunks != 1 else table["v"].chunk(0))
    low = v.min(axis=0)
    width = (v.max(axis=0) - low) // CELLS + 1
    data = ((v - low) // width).astype(np.uint8) if cells else v
    return pa.RecordBatch.from_pydict({
        "dims": pa.array([v.shape[1]], pa.int32()), "ids": [ids.tobytes()],
        "data": [data.tobytes()], "low": [low.tobytes()], "width": [width.tobytes()]})


def _scan(k: int):
    """Candidates of each pair of a query block and a block of cells."""
    def scan(batches):
        for batch in batches:
            for r in batch.to_pylist():
                q = np.frombuffer(r["q_data"], np.int64).reshape(-1, r["q_dims"]).astype(float)
                cells = np.frombuffer(r["data"], np.uint8).reshape(-1, r["dims"])
                low, width = (np.frombuffer(r[c], np.int64) for c in ("low", "width"))
                q_ids, ids = (np.frombuffer(r[c], "<i8") for c in ("q_ids", "ids"))
                both = min(r["q_dims"], r["dims"])
                q, low, width = q[:, :both], low[:both], width[:both]
                base = q @ (low + cells[:, :both] * width.astype(float)).T
                spread = q * (width - 1)
                upper = base + np.maximum(spread, 0).sum(axis=1)[:, None]
                lower = base + np.minimum(spread, 0).sum(axis=1)[:, None]
                own = q_ids[:, None] == ids[None, :]
                lower[own] = upper[own] = -np.inf
                at = max(0, len(ids) - k)
                least = np.partition(lower, at, axis=1)[:, at]
                i, j = np.nonzero((upper >= least[:, None]) & ~own)
                yield pa.RecordBatch.from_pydict({
                    "query_id": q_ids[i], "vec_id": ids[j],
                    "lower": lower[i, j], "upper": upper[i, j]})
    return scan


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query among all other vectors.

    ``vectors`` has vec_id and v (whole numbers); ``is_query`` marks the queries.
    Ties go to the smaller vec_id. Vectors of other lengths are compared over
    the components both have. An id with several different vectors keeps its
    best one. Returns query_id, rank (from 1), vec_id, score; an empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "vectors")
    # of equal vectors only the k + 1 smallest ids can ever be among the k best
    same = Window.partitionBy("v").orderBy("vec_id")
    kept = vectors.withColumn("_copy", F.row_number().over(same)).where(
        F.col("_copy") <= k + 1).drop("_copy")
    schema = "dims int, ids binary, data binary, low binary, width binary"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = (kept.repartition(max(1, tasks // 4)).mapInArrow(_blocks(BLOCK, True), schema)
             .withColumn("_at", F.spark_partition_id()))
    queries = (vectors.where(is_query).coalesce(max(1, tasks // 4))
               .mapInArrow(_blocks(QUERY_BLOCK, False), schema)
               .select(F.col("dims").alias("q_dims"), F.col("ids").alias("q_ids"),
                       F.col("data").alias("q_data"),
                       F.explode(F.sequence(F.lit(0), F.lit(max(1, tasks // 4) - 1))).alias("_at")))
    bounds = stored(cells.join(queries, "_at").mapInArrow(
        _scan(k), "query_id long, vec_id long, lower double, upper double")
        .groupBy("query_id", "vec_id").agg(F.max("lower").alias("lower"),
                                           F.max("upper").alias("upper")), "bounds")
    by_lower = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    by_upper = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    kth = (bounds.withColumn("_n", F.row_number().over(by_lower)).where(F.col("_n") <= k)
           .groupBy("query_id").agg(F.min("lower").alias("least")))
    candidates = (bounds.join(kth, "query_id").where("upper >= least")
                  .withColumn("_turn", F.row_number().over(by_upper)))

    def read_exact(pairs: DataFrame) -> DataFrame:
        score = F.aggregate(F.zip_with("q", "v", lambda a, b: F.coalesce(a * b, F.lit(0))),
                            F.lit(0).cast("long"), lambda total, x: total + x)
        return (pairs.select("query_id", "vec_id").join(vectors, "vec_id")
                .join(vectors.where(is_query).select(F.col("vec_id").alias("query_id"),
                                                     F.col("v").alias("q")), "query_id")
                .groupBy("query_id", "vec_id").agg(F.max(score).alias("score")))

    first = stored(read_exact(candidates.where(F.col("_turn") <= k)), "first-exact")
    certain = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    later = read_exact(candidates.where(F.col("_turn") > k).join(certain, "query_id")
                       .where(F.col("upper") >= F.col("reached")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(later).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
