"""WARC archives in which equal pages are stored once.

Page headers are grouped by payload digest.  The page with the least id keeps its payload
in a response record; the others become revisit records that name it.  Records are
written by Spark's text writer, whose separator is the blank line that ends a WARC
record, so archives are committed task by task on any file system.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.llm.binary_files import write_bytes
from roomwatch.operators.broadcast import checked_broadcast
from roomwatch.session import run_dir
from roomwatch.sources.tables import read_table

# Payloads of fewer bytes are stored each: a revisit record would be no shorter.
LEAST_BYTES = 100
PAGES_PER_FILE = 2000

BREAK = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``page_id, digest, refers_to`` of every page whose payload a page with a smaller id holds.

    Only headers are shuffled.  Pages without an id are never revisits.  Different pages that share an id are told apart
    by their digest.
    """
    headers = (pages.select("page_id", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
               .where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
               .select("page_id", F.sha2("payload", 256).alias("digest")))
    firsts = (headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
              .where("refers_to < last").drop("last"))
    return headers.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    """One header line; line breaks in the value would forge others."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(BREAK)), F.lit(""))


def _urn(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write a record for each row of ``pages(page_id, url, html)``.

    A null page is an empty payload.  Rows that repeat an id and its page give
    a record each, all of the same type; different pages of one id keep their own payloads.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    # While the revisits are few, pages stay where they lie.
    revisits, _ = checked_broadcast(resolve_revisits(pages, least_bytes).checkpoint())
    rows = (rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).join(revisits, ["page_id", "digest"], "left")
            .withColumn("size", F.octet_length("html")))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
                    _header("Content-Length", F.col("size").cast("string")), F.lit(BREAK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn("page_id")), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", _urn("refers_to")), _header("WARC-Profile", F.when(revisit, REVISIT)),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
        _header("Content-Length", F.octet_length("block").cast("string")), F.lit(BREAK), F.col("block"))
    write_bytes(rows.withColumn("block", block).select(record.alias("record")), "record", path, separator=BREAK * 2,
                maxRecordsPerFile=PAGES_PER_FILE, compression="gzip")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """``(headers, http headers, payload)`` of every record of an archive."""
    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode("utf-8", "replace").split(BREAK)[1:])

    at, blank = 0, (BREAK * 2).encode()
    while at < len(data):
        end = data.index(blank, at)
        headers = fields(data[at:end])
        at = end + 4 + int(headers["Content-Length"])
        head = data.index(blank, end + 4)
        yield headers, fields(data[end + 4:head]), data[head + 4:at]
        at += 4


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def plain(urn: str | None) -> str | None:
        return urn and urn.removeprefix("<urn:page:").removesuffix(">")

    for batch in batches:
        for content in batch.column(0):
            rows = []
            for headers, http, payload in parse_records(gzip.decompress(content.as_py())):
                response = headers["WARC-Type"] == "response"
                digest = hashlib.sha256(payload).hexdigest() if response else headers["WARC-Payload-Digest"].removeprefix("sha256:")
                rows.append((plain(headers.get("WARC-Record-ID")), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                             plain(headers.get("WARC-Refers-To")), digest, len(payload) if response else int(http["Content-Length"]),
                             payload if response else None))
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record.  A response's digest and size are those of the payload read; a
    revisit has no payload and states those of the page it refers to."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _records, "page_id string, url string, record_type string, refers_to string, payload_digest string, "
                  "payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl as deduplicated archives, read back record by record."""
    pages, path = read_table(spark, data_dir, "pages"), run_dir(spark, "web-archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
