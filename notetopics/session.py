"""Session-level helpers: the shared checkpoint folder and file-system checks."""

from __future__ import annotations

import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Makes Spark delete a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Held while a plan is made under settings other than the session's own.
_planning = threading.Lock()
#: Folders of the tables that this process has stored.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds intermediate tables and checkpoints.

    It is the running session's ``spark.checkpoint.dir`` (or what
    ``SparkContext.setCheckpointDir`` was given). A session without one uses a
    folder under ``spark.sql.warehouse.dir``, which all executors share too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Like a checkpoint this cuts the lineage and survives lost executors, but
    later reads take only the columns they need. The shuffle files behind it are
    deleted at once, so a job of many steps needs disk for one of them at a time.
    ``compression="zstd"`` halves the files of tables that hold whole texts.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned and nothing reads any more.

    Any other DataFrame, also one derived from such a table, is left as it is.
    """
    for table in tables:
        path = _folders.pop(table, None)
        if path:
            fs, folder = _fs_path(table.sparkSession, path)
            fs.delete(folder, True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def as_column(df: DataFrame, source: str, name: str, type_name: str | None = None):
    """Column ``source`` of ``df`` as ``name`` of type ``type_name``.

    Adds a cast or an alias only where it changes something, so a column
    already right passes through as itself.
    """
    from pyspark.sql import functions as F

    col = F.col(source)
    if type_name is not None and df.schema[source].dataType.simpleString() != type_name:
        col = col.cast(type_name)
    elif source == name:
        return col
    return col.alias(name)


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but the result keeps its hash partitioning.

    Spark records a checkpoint's partitioning only from a non-adaptive plan,
    so this one plan is made with adaptive execution off. Later joins
    and aggregations on the same key then need no shuffle of this table.

    Columns are checkpointed under fresh names and renamed back above the
    checkpoint: the optimizer may drop an alias of a column to its own name
    somewhere upstream, and the recorded partitioning would then name a
    column the checkpoint does not output. Fresh names are never dropped,
    and the renaming on top carries the partitioning through.
    """
    from pyspark.sql import functions as F

    spark = df.sparkSession
    names = df.columns
    staged = df.select(*[F.col(f"`{c}`").alias(f"_p{i}") for i, c in enumerate(names)])
    key = "spark.sql.adaptive.enabled"
    # Only planning needs the setting, so other threads of the session wait for no job.
    with _planning:
        previous = spark.conf.get(key)
        spark.conf.set(key, "false")
        try:
            staged._jdf.queryExecution().executedPlan()
        finally:
            spark.conf.set(key, previous)
    saved = checkpoint(staged)
    return saved.select(*[F.col(f"_p{i}").alias(c) for i, c in enumerate(names)])
