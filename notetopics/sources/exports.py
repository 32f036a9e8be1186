"""Raw note export files: CSV with a header, quoted text that may span lines.

Files reach these functions in one of two forms:

* as a table with one row per file and the whole content in one column. Each
  body is cut into records inside its row.
* as paths. A file may then be far larger than a task can hold, so it is read
  as lines by as many tasks as it has splits. Whether a line begins inside
  quotes depends on all lines before it; each line says how it turns "outside"
  and "inside" into the state after it, running windows chain these turns
  within every split, and one short table chains the splits of a file.

Both give the same records, each either loaded or listed as unloadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import csv_fields
from ..functions.numbers import parse_date, parse_long, parse_timestamp_ntz
from ..session import stored

# Column names of the note export files, in their usual order.
EXPORT_COLUMNS = ["ROW_ID", "SUBJECT_ID", "HADM_ID", "CHARTDATE", "CHARTTIME", "STORETIME",
                  "CATEGORY", "DESCRIPTION", "CGID", "ISERROR", "TEXT"]

# Columns without which a file cannot be used.
REQUIRED_COLUMNS = ["ROW_ID", "TEXT"]


def _checked_header(record: Column, file_name: Column) -> Column:
    """The upper-cased column names of a header record; fails without the required ones."""
    names = F.transform(csv_fields.record_fields(record), lambda h: F.upper(F.trim(h)))
    usable = F.coalesce(F.forall(F.array(*map(F.lit, REQUIRED_COLUMNS)),
                                 lambda name: F.array_contains(F.filter(names, lambda n: n.isNotNull()),
                                                               name)), F.lit(False))
    return F.when(usable, names).otherwise(F.raise_error(F.concat(
        F.lit("export file lacks ROW_ID or TEXT in its header: "),
        F.coalesce(file_name.cast("string"), F.lit("?")))).cast("array<string>"))


def body_records(bodies: DataFrame, body_col: str = "body",
                 name_col: str = "file_name") -> DataFrame:
    """``file_name, header, record_no, record`` of files held in a table.

    ``record`` is raw text without its line end; ``record_no`` counts a file's
    records from 1, without the header and blank lines. A file whose header
    lacks ROW_ID or TEXT fails the query, as does an empty one.
    """
    files = bodies.select(F.col(name_col).alias("file_name"),
                          csv_fields.file_records(body_col).alias("records"))
    files = files.select("file_name", _checked_header(F.get("records", F.lit(0)), F.col("file_name"))
                         .alias("header"), "records")
    return (files.select("file_name", "header", F.posexplode("records").alias("record_no", "record"))
            .where((F.col("record_no") > 0) & F.col("header").isNotNull())
            .withColumn("record_no", F.col("record_no").cast("long")))


def _with_turns(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``fixed`` and ``odd``: what all rows up to each one do to the quote state.

    ``opens`` and ``stays`` say whether a row ends inside quotes when it begins
    outside and inside. A row where both agree fixes the state; one that opens
    but does not stay turns it over. The state after a row is ``fixed`` (NULL:
    the state before the first row), turned over if ``odd``.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    turned = F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(so_far) % 2 == 1
    rows = rows.withColumn("odd", turned)
    return rows.withColumn("fixed", F.last(F.when(
        F.col("opens") == F.col("stays"), F.col("opens") != F.col("odd")), True).over(so_far))


def _state(turns: Column | str, entered: Column) -> Column:
    """Whether the text is inside quotes after ``turns`` when it was ``entered`` before."""
    turns = F.col(turns) if isinstance(turns, str) else turns
    return F.coalesce(turns["fixed"], entered) != F.coalesce(turns["odd"], F.lit(False))


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """The columns of :func:`body_records` for CSV files under a path, folder or glob.

    Lines are stored once, so that each keeps its place for good. One record is
    put together by one task, so a quote that is never closed must not be
    followed by more text than a task can hold.
    """
    lines = stored(spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")),
        "export-lines")
    lines = lines.select("*", csv_fields.opens_quote("line").alias("opens"),
                         csv_fields.stays_quoted("line").alias("stays"))
    in_split = Window.partitionBy("file_name", "split").orderBy("line_no")
    lines = _with_turns(lines, ["file_name", "split"], "line_no")
    lines = lines.withColumn("before", F.lag(F.struct("fixed", "odd")).over(in_split))

    def begins(entered: Column) -> Column:
        return ~_state("before", entered) & ~F.col("line").isin("", "\r")

    # What each split does as a whole, for both states it may be entered in.
    out, inside = F.lit(False), F.lit(True)
    splits = lines.groupBy("file_name", "split").agg(
        F.max_by(F.struct("fixed", "odd"), "line_no").alias("turns"),
        F.count_if(begins(out)).alias("if_out"), F.count_if(begins(inside)).alias("if_inside"))
    splits = _with_turns(splits.select("file_name", "split", "if_out", "if_inside",
                                       _state("turns", out).alias("opens"),
                                       _state("turns", inside).alias("stays")),
                         ["file_name"], "split")
    in_file = Window.partitionBy("file_name").orderBy("split")
    splits = splits.withColumn("entered", F.coalesce(
        F.lag(_state(F.struct("fixed", "odd"), out)).over(in_file), out))
    found = F.when(F.col("entered"), F.col("if_inside")).otherwise(F.col("if_out"))
    splits = splits.select("file_name", "split", "entered",
                           (F.sum(found).over(in_file) - found).alias("earlier_records"))

    placed = lines.join(splits, ["file_name", "split"]).select(
        "file_name", "split", "line_no", "line", "earlier_records",
        begins(F.col("entered")).alias("begins"), _state("before", F.col("entered")).alias("inside"))
    placed = placed.where(F.col("begins") | F.col("inside")).withColumn(
        "record_no", F.col("earlier_records") + F.count_if("begins").over(in_split) - 1)
    pieces = F.array_sort(F.collect_list(F.struct("split", "line_no", "line")))
    records = placed.groupBy("file_name", "record_no").agg(F.regexp_replace(
        F.array_join(F.transform(pieces, lambda p: p["line"]), "\n"), r"\r\z", "").alias("record"))
    headers = records.where(F.col("record_no") == 0).select(
        "file_name", _checked_header(F.col("record"), F.col("file_name")).alias("header"))
    return records.where(F.col("record_no") > 0).join(headers, "file_name").select(
        "file_name", "header", "record_no", "record")


def export_records(records: DataFrame) -> DataFrame:
    """``file_name, record_no`` and every export column as text, for readable records.

    Columns are found by header name, ignoring case; a column missing from a
    file is NULL, as is an empty field, quoted or not.
    """
    split = records.where(~csv_fields.is_unparsable("record")).select(
        "file_name", "record_no", "header", csv_fields.record_fields("record").alias("fields"))
    return split.select("file_name", "record_no", *[
        F.try_element_at("fields", F.nullif(F.array_position("header", F.lit(name)), F.lit(0))
                         .cast("int")).alias(name.lower()) for name in EXPORT_COLUMNS])


def unloadable_records(records: DataFrame) -> DataFrame:
    """``file_name, record_no, record, reason`` of every record that cannot be loaded.

    The reason is ``unparsable`` for an unclosed quote or text after a closing
    quote, else ``bad_id`` for a ROW_ID that is no signed 64-bit integer. Every
    other record is one row of :func:`raw_notes` and of :func:`typed_notes`.
    """
    row_id = F.try_element_at(csv_fields.record_fields("record"),
                              F.array_position("header", F.lit("ROW_ID")).cast("int"))
    reason = (F.when(csv_fields.is_unparsable("record"), "unparsable")
              .when(parse_long(row_id).isNull(), "bad_id"))
    return records.select("file_name", "record_no", "record", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def raw_notes(records: DataFrame) -> DataFrame:
    """``row_id, subject_id, text`` of every readable record with a valid ROW_ID.

    Text is exactly as between its quotes, line breaks kept.
    """
    return export_records(records).select(
        parse_long("row_id").alias("row_id"), parse_long("subject_id").alias("subject_id"),
        "text").where(F.col("row_id").isNotNull())


def typed_notes(records: DataFrame) -> DataFrame:
    """Every readable record with a valid ROW_ID as a typed notes table.

    Ids are 64-bit integers (NULL if empty or invalid), chartdate a date,
    charttime and storetime wall-clock timestamps without time-zone shift;
    the text columns are unchanged.
    """
    return export_records(records).select(
        parse_long("row_id").alias("row_id"),
        parse_long("subject_id").alias("subject_id"),
        parse_long("hadm_id").alias("hadm_id"),
        parse_date("chartdate").alias("chartdate"),
        parse_timestamp_ntz("charttime").alias("charttime"),
        parse_timestamp_ntz("storetime").alias("storetime"),
        "category", "description",
        parse_long("cgid").alias("cgid"),
        "iserror", "text",
    ).where(F.col("row_id").isNotNull())


def parse_raw_notes(bodies: DataFrame, body_col: str = "body",
                    name_col: str = "file_name") -> DataFrame:
    """:func:`raw_notes` of files held in a table."""
    return raw_notes(body_records(bodies, body_col, name_col))


def parse_note_exports(bodies: DataFrame, body_col: str = "body",
                       name_col: str = "file_name") -> DataFrame:
    """:func:`typed_notes` of files held in a table."""
    return typed_notes(body_records(bodies, body_col, name_col))


def read_raw_notes(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files (a file, folder or glob) as ``row_id, subject_id, text``."""
    return raw_notes(file_records(spark, path))


def load_note_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files as the typed notes table."""
    return typed_notes(file_records(spark, path))


def read_unloadable_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of export CSV files that neither reader loads, with the reason."""
    return unloadable_records(file_records(spark, path))
