"""WARC archives of web pages in which repeated payloads are stored once."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.llm.storage import stored
from rosterhouse.session import new_run_dir
from rosterhouse.sources.tables import read_table

# Shorter payloads are stored each time: a revisit record would save nothing.
SHORTEST_REVISIT = 100
# Pages and bytes in one archive file at most; a reader holds one file at a time.
PAGES_PER_FILE, BYTES_PER_FILE = 2000, 256 << 20
# Room for a record's headers, but for its url.
HEADER_BYTES = 1024

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, s, n) for s, n in (
        (1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    # A null value leaves the header out; control characters cannot start another header.
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", " "),
                               F.lit(CRLF)), F.lit(""))


def resolve_revisits(pages: DataFrame, shortest: int = SHORTEST_REVISIT) -> tuple[DataFrame, int]:
    """Pages with their payload digest and ``original_id``, the smallest page_id with the same payload.

    ``original_id`` is null for payloads shorter than ``shortest`` bytes. Only
    digests and ids are shuffled to find it. Also returns the bytes of the largest page.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("digest"))
    # Digests that occur once need no lookup: their page is the original. The rest is
    # stored first, so that its size is known and payloads stay where they are if it is small.
    largest = rows.agg(F.max(F.col("payload_bytes") + F.coalesce(F.octet_length("url"), F.lit(0)))).first()[0]
    originals = stored(rows.where(F.col("payload_bytes") >= shortest).groupBy("digest")
                       .agg(F.min("page_id").alias("original_id"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").drop("n"), "warc-originals")
    return rows.join(originals, "digest", "left"), largest or 0


def write_archives(pages: DataFrame, path: str, shortest: int = SHORTEST_REVISIT,
                   written_at: dt.datetime | None = None) -> None:
    """Writes a WARC 1.1 record for every page to files under ``path``.

    The page with the smallest page_id of an equal payload becomes a response
    record, the others revisit records that refer to it; rows that repeat that
    page_id are responses too. A null html is an empty payload.
    """
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows, largest = resolve_revisits(pages, shortest)
    per_file = max(1, min(PAGES_PER_FILE, BYTES_PER_FILE // (largest + HEADER_BYTES)))
    revisit = F.col("original_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    headers = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("original_id"), F.col("digest")))),
        _header("X-Page-ID", F.col("page_id")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)))
    # A record ends with two line breaks: the line separator of the text writer.
    (rows.select(F.concat(headers, F.lit(CRLF), block).alias("value"))
         .write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", per_file).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (lower-case names) and block of each record of an archive."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode("utf-8", "replace").split(CRLF)
        if not re.fullmatch(r"WARC/1\.[01]", version):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, view[start:at]
        at += 4


RECORDS = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, payload binary")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    Digest and length of a response come from the payload that was read, those of
    a revisit from its headers. ``payload`` is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_records(content.as_py()):
                    http, body = block.tobytes().split(b"\r\n\r\n", 1)
                    page = headers.get("x-page-id")
                    response = headers["warc-type"] == "response"
                    digest = hashlib.sha256(body).hexdigest() if response else headers["warc-payload-digest"].split(":")[1]
                    size = len(body) if response else int(http.rsplit(b" ", 1)[1])
                    rows.append((None if page is None else int(page), headers.get("warc-target-uri"), headers["warc-type"],
                                 digest, size, body if response and payloads else None))
                types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=["page_id", "url", "record_type", "payload_digest", "payload_bytes", "payload"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(read, RECORDS)


def with_originals(records: DataFrame, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """Joins revisit records to the response with their payload: adds ``refers_to``, its page_id.

    ``records`` is read several times and best stored.
    """
    revisits, responses = (records.where(F.col("record_type") == kind) for kind in ("revisit", "response"))
    originals = (responses.where(F.col("payload_bytes") >= shortest)
                          .groupBy("payload_digest").agg(F.min("page_id").alias("refers_to")))
    return revisits.join(originals, "payload_digest", "left").unionByName(responses.withColumn("refers_to", F.lit(None).cast("long")))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages and lists the records that the archives then hold."""
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    return with_originals(stored(read_archives(spark, path, payloads=False), "warc-records")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
