"""Web archives (WARC) written and read with Spark's text source.

Every record starts with the magic line ``WARC/1.1``. Reading splits the files
at that line, so large files are read by many tasks; each fragment is a candidate
record whose header says where its successor starts. A payload may hold the magic
line too (a page about web archives does), so the candidates of a file are
checked as a chain: pointers jump from the start of the file, and only records
they reach are real. Fragments between them belong to the payload before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetopics.llm.components import sized_broadcast
from notetopics.session import fresh_dir, stored
from notetopics.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: The profile of revisits whose payload equals that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Fragments beside whole records that are sent to every task at most; more are joined by a shuffle.
BROADCAST_FRAGMENTS = 200_000
#: Records a file holds at most; bounds what checking one file's chain needs.
RECORDS_PER_FILE = 100_000


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: each 10 hexadecimal digits make 8 base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0")
             for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    The smallest page_id of each payload becomes a response; further pages with
    an equal payload become revisits that refer to it and carry no payload. A
    null html is an empty payload, a null url leaves out the target address, a
    null page_id counts as larger than all others, and repeated rows are
    written as often as they come. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    # only payloads that several pages share are joined, so most pages meet no partner
    shared = stored(pages.groupBy("digest").agg(F.min("page_id").alias("first_id"),
                                                F.count("*").alias("n"))
                    .where("n > 1").select("digest", "first_id"), "shared-payloads")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    block = F.when(revisit, F.lit(HTTP_HEADER)).otherwise(F.concat(F.lit(HTTP_HEADER), "html"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                        "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Date", now),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(
            F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        line("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        line("WARC-Refers-To", F.when(revisit, F.concat(
            F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    (pages.join(sized_broadcast(shared, 200_000), "digest", "left").select(record.alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _reachable(candidates: pd.DataFrame) -> pd.DataFrame:
    """For each fragment of one file, the start of the real record it lies in."""
    candidates = candidates.sort_values(["block", "row"], ignore_index=True)
    sizes = candidates["size"].to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) - len(MAGIC)
    n = len(starts)
    # successor of each candidate as an index; n stands for the end of the chain
    ends = starts + len(MAGIC) + candidates["declared"].to_numpy()
    jump = np.searchsorted(starts, ends)
    wrong = (jump < n) & (starts[np.minimum(jump, n - 1)] != ends)
    jump[wrong | (candidates["declared"].to_numpy() < 0)] = n
    jump = np.append(jump, n)
    first = int(np.searchsorted(starts, 0))
    reached = np.zeros(n + 1, dtype=bool)
    reached[first] = True
    while True:  # each step doubles the length of the jumps
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all() and (jump == jump[jump]).all():
            break
        reached, jump = more, jump[jump]
    reached = reached[:n]
    owner = np.maximum.accumulate(np.where(reached, np.arange(n), -1))
    candidates["record"] = np.where(owner >= 0, starts[np.maximum(owner, 0)], -1)
    candidates["at"] = starts
    candidates["parts"] = candidates.groupby("record")["at"].transform("size")
    return candidates[["file", "block", "row", "record", "at", "parts"]]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``: file, header (string), block (binary).

    Files cut off in the middle of a record give the records before it. The chain of
    a file is followed on the sizes of its fragments alone. Nearly all fragments are
    a whole record and go on as they are; only those of payloads that hold the magic
    line are put together by a shuffle.
    """
    raw = (spark.read.option("lineSep", MAGIC).text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row"), "value"))
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(F.concat(F.lit("\r\n"), head), r"(?i)\r\nContent-Length: *(\d+)", 1)
    declared = F.when((length != "") & F.contains("value", F.lit(END)),
                      F.octet_length(head) + length.try_cast("long") + 2 * len(END))
    fragments = stored(raw.select(
        "*", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        F.coalesce(declared.cast("long"), F.lit(-1).cast("long")).alias("declared")), "fragments", "zstd")
    chain = (fragments.select("file", "block", "row", "size", "declared").groupBy("file")
             .applyInPandas(_reachable, "file string, block long, row long, record long, at long, "
                                        "parts int"))
    split = sized_broadcast(stored(chain.where("parts > 1 OR record < 0"), "split-records"),
                            BROADCAST_FRAGMENTS)
    place = ["file", "block", "row"]
    texts = fragments.select(*place, "value")
    joined = (texts.join(split.where("record >= 0"), place).groupBy("file", "record")
              .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .select("file", F.array_join(F.col("parts.value"), MAGIC).alias("value")))
    whole = texts.join(split, place, "left_anti").select("file", "value").union(joined)
    head = F.substring_index("value", END, 1)
    size = F.regexp_extract(F.concat(F.lit("\r\n"), head),
                            r"(?i)\r\nContent-Length: *(\d+)", 1).try_cast("long")
    body = F.expr(f"substring(CAST(value AS BINARY), octet_length(header) + {len(END) + 1}, size)")
    return (whole.withColumn("header", head).withColumn("size", size.cast("int"))
            .select("file", "header", body.alias("block"), "size")
            .where(F.octet_length("block") == F.col("size")).drop("size"))


def page_records(records: DataFrame) -> DataFrame:
    """Pages of an archive: identifiers, type and the payload's length and digest.

    Responses are measured from the payload that was read; revisits carry none,
    so theirs come from the record's header.
    """
    def field(name: str, pattern: str = r"([^\r\n]*)") -> Column:
        text = F.regexp_extract(F.concat(F.lit("\r\n"), "header"),
                                rf"(?i)\r\n{name}: *{pattern}", 1)
        return F.when(text != "", text)

    payload = F.expr(f"substring(block, {len(HTTP_HEADER) + 1})")
    kind = field("WARC-Type")
    revisit = kind == "revisit"
    return records.select(
        field("WARC-Record-ID", r"<urn:page:(-?\d*)>").try_cast("long").alias("page_id"),
        F.when(revisit, field("WARC-Payload-Length").try_cast("long"))
        .otherwise(F.octet_length(payload).cast("long")).alias("payload_bytes"),
        F.when(revisit, field("WARC-Payload-Digest", r"sha1:(\w+)"))
        .otherwise(base32_sha1(payload)).alias("payload_digest"),
        kind.alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d*)>").try_cast("long").alias("refers_to"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = fresh_dir(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return page_records(read_archive(spark, path))
