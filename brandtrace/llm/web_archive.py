"""Archive web pages as WARC records that store every payload once.

An archive is a folder with two tables. ``payloads`` holds each distinct payload
under its SHA-256 digest. ``records`` holds, for every page, all bytes of its WARC
record up to the payload, and that digest. Joining them gives the records back byte
for byte. While reading, every payload is hashed again and must match its digest.

Of the pages with equal payloads, the one with the largest id is a ``response``; the
others are ``revisit`` records that refer to it and have no payload of their own.
Payloads shorter than ``min_bytes`` aren't shared this way: all are responses.

A missing page counts as an empty one, and a missing id comes before all others.
Rows with equal id and payload are the same capture and become equal records. A
missing address leaves its header line out.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.llm import common

LINE = "\r\n"
RECORD_END = LINE * 2
PAGE = "urn:page:"  # record ids are this and the page's id
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # of numbers to base 32


def sha1_base32(content: Column) -> Column:
    """SHA-1 in base 32, as WARC headers have it: eight letters for every ten hexadecimal digits."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _header(name: str, value: Column | str) -> Column:
    """A header line, or nothing if the value is missing."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(LINE)), F.lit(""))


def field(head: Column, name: str) -> Column:
    """The value of a WARC header; NULL if the record has none."""
    return F.nullif(F.regexp_extract(head, rf"(?:^|\n){name}: ([^\r\n]*)", 1), F.lit(""))


def write(pages: DataFrame, path: str, min_bytes: int = 0, date: str | None = None) -> str:
    """Archive ``pages(page_id, url, html)`` in the new folder ``path``. ``date`` is when they were fetched, now by default."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages.html.cast("binary"), F.lit(b""))
    captured = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha256"))
    captured.groupBy("sha256").agg(F.first("payload").alias("payload")).write.option(
        "compression", "zstd").parquet(f"{path}/payloads")

    named = F.struct(F.col("page_id").isNotNull().alias("known"), "page_id", "url")  # NULL sorts first
    shared = common.stored(captured.groupBy("sha256").agg(F.max(named).alias("first")), "archive-responses")
    rows = captured.select("sha256", "page_id", "url", F.octet_length("payload").alias("bytes"),
                           sha1_base32(F.col("payload")).alias("sha1")).join(shared, "sha256")
    fresh = (F.col("bytes") < min_bytes) | F.col("page_id").eqNullSafe(F.col("first.page_id"))
    body = F.when(fresh, F.col("bytes")).otherwise(0)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("bytes"), F.lit(RECORD_END))

    def record_id(page_id):
        return F.concat(F.lit(f"<{PAGE}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    def address(url):
        return F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20")  # would break the header

    head = F.concat(
        F.lit(f"WARC/1.1{LINE}"), _header("WARC-Type", F.when(fresh, "response").otherwise("revisit")),
        _header("WARC-Record-ID", record_id(F.col("page_id"))), _header("WARC-Date", date),
        _header("WARC-Target-URI", address(F.col("url"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(fresh, "").otherwise(F.concat(
            _header("WARC-Profile", PROFILE), _header("WARC-Refers-To", record_id(F.col("first.page_id"))),
            _header("WARC-Refers-To-Target-URI", address(F.col("first.url"))))),
        _header("Content-Type", "application/http;msgtype=response"),
        _header("Content-Length", (F.octet_length(http) + body).cast("string")), F.lit(LINE), http)
    rows.select("page_id", head.alias("head"), "sha256").write.option("compression", "zstd").parquet(f"{path}/records")
    return path


def read(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive: ``page_id``, ``head`` and the full ``payload``, also that of revisits.

    Fails on a payload that doesn't match its digest.
    """
    stored = spark.read.schema("sha256 string, payload binary").parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary"))
    records = spark.read.parquet(f"{path}/records")
    return records.join(stored.select("sha256", sound.alias("payload")), "sha256").select("page_id", "head", "payload")


def export(spark: SparkSession, path: str, out: str) -> str:
    """Write an archive's records as a new folder of plain WARC files, revisits without payload."""
    body = F.when(field(F.col("head"), "WARC-Type") == "revisit", b"").otherwise(F.col("payload"))
    record = F.concat(F.col("head").cast("binary"), body).cast("string")  # bytes stay as they are
    read(spark, path).select(record).write.option("lineSep", RECORD_END).text(out)
    return out


def report_records(spark: SparkSession, data_dir: str, min_bytes: int = 0) -> DataFrame:
    """Archive all pages, read the archive back and say what each page's record holds."""
    pages = common.read(spark, data_dir, "pages").select("page_id", "url", "html")
    path = write(pages, common.new_folder(spark, "web-archive"), min_bytes)
    head, page = F.col("head"), F.regexp_extract("head", rf"\nWARC-Refers-To: <{PAGE}(-?\d+)>", 1)
    return read(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"), field(head, "WARC-Type").alias("record_type"),
        F.nullif(page, F.lit("")).cast("long").alias("refers_to"))
