"""Web archives (WARC 1.1): written from pages, read back, and assembled into captures.

A page becomes three records that belong together: its ``response`` (or, when another page has
the same payload, a ``revisit`` that refers to it), the ``request``, and a ``metadata`` record
with the page's id.  Request and metadata name the capture in ``WARC-Concurrent-To``; the reader
joins them through that identifier into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.common import attach, maybe_in, read_table, staged
from contactflow.session import scratch_dir

CRLF = "\r\n"
END_OF_RECORD = CRLF * 2
CAPTURES = ("response", "revisit", "resource")
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
           "payload_digest string, payload_bytes bigint, fields string")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(role: str, page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws("/", F.lit(role), F.coalesce(page_id.cast("string"), F.lit("")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    lines = [F.lit("WARC/1.1")]
    # A null value leaves its header out; line ends inside a value would end the header.
    lines += [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " ") if isinstance(value, Column) else F.lit(value))
              for name, value in headers.items()]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(END_OF_RECORD), block)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped archives into the new ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id
    is written in full and the others as revisits of it.  A null html is an empty payload.  Rows
    that repeat a page's id and payload are the same capture and get the same record ids.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    firsts = staged(page.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")), "payloads")
    total = firsts.agg(F.sum("pages")).first()[0] or 0
    # A payload that no other page has needs no join.
    page = maybe_in(page, "digest", firsts.where("pages > 1").select("digest"), "shared")
    page = attach(page.where("shared"), firsts, "digest", "pages", total).unionByName(
        page.where("not shared").withColumns({"first_id": F.col("page_id"), "pages": F.lit(1).cast("bigint")})).drop("shared")
    size = F.octet_length("html")
    revisit = (size >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    own, first = (_record_id("capture", F.col(c), F.col("digest")) for c in ("page_id", "first_id"))
    when_revisit = lambda value: F.when(revisit, value)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), size.cast("string"), F.lit(END_OF_RECORD))
    about = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": F.col("url")}
    capture = _record({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": own, **about,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "WARC-Profile": when_revisit(F.lit(IDENTICAL_PAYLOAD)),
        "WARC-Refers-To": when_revisit(first), "Content-Type": "application/http;msgtype=response",
    }, F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    target = F.regexp_replace(F.coalesce("url", F.lit("/")), r"[\s]+", "%20")
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("page_id"), F.col("digest")), **about,
                       "WARC-Concurrent-To": own, "Content-Type": "application/http;msgtype=request"},
                      F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{END_OF_RECORD}")))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("page_id"), F.col("digest")), **about,
                        "WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"},
                       F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.lit("")))
    records = page.select(F.concat_ws(END_OF_RECORD, capture, request, metadata))
    records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(folder)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, gzipped or plain."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, list[str]] = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        yield headers, stream.read(int(headers.get("content-length", ["0"])[0]))


def _row(headers: dict[str, list[str]], block: bytes) -> tuple:
    one = lambda name: headers.get(name, [None])[0]
    kind, payload, fields, size = one("warc-type"), block, None, None
    if (one("content-type") or "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        lengths = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = int(lengths[0]) if lengths and kind == "revisit" else None
    elif one("content-type") == "application/warc-fields":
        fields = block.decode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":  # its payload is the other capture's
        digest = (one("warc-payload-digest") or "").rpartition(":")[2] or None
    return (one("warc-record-id"), kind, one("warc-target-uri"), headers.get("warc-concurrent-to", []), one("warc-refers-to"),
            digest, size if kind == "revisit" else len(payload), fields, payload)


def read_archive(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The records of all archives in ``folder``, with the payload bytes if ``payloads``.

    A task reads one archive at a time and unpacks it record by record, so archives must fit an
    executor's memory compressed (they are customarily held below 1 GB).  Digest and size come
    from the payload itself; a revisit, which has none, repeats those of the capture it refers to.
    """
    columns = [c.split()[0] for c in RECORDS.split(", ")] + ["payload"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for headers, block in parse_records(archive):
                    rows.append(_row(headers, block) if payloads else (*_row(headers, block)[:-1], None))
                    held += 500 + len(block) * payloads
                    if held > 16_000_000:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
        return out if payloads else out.drop(columns="payload")

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(parse, RECORDS + ", payload binary" * payloads)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id, capture, request, metadata, n_metadata``.

    Requests and metadata belong to the capture that they name as concurrent, or that names
    them.  A capture without a request or metadata has null there; of several it shows the one
    with the least record id, and ``n_metadata`` counts them.  Records that repeat an id are one
    record.  Companions of no known capture have no row.
    """
    body = [F.col(c) for c in records.columns if c != "concurrent_to"]
    captures = records.where(F.col("record_type").isin(*CAPTURES))
    others = records.where(F.col("record_type").isin("request", "metadata"))
    named = captures.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("record_id"))
    links = others.select(F.explode("concurrent_to").alias("capture_id"), F.struct(*body).alias("record")).unionByName(
        others.join(named, "record_id").select("capture_id", F.struct(*body).alias("record")))
    role = lambda kind: F.when(F.col("record.record_type") == kind, F.col("record"))
    companions = links.distinct().groupBy("capture_id").agg(
        F.min(role("request")).alias("request"), F.min(role("metadata")).alias("metadata"), F.count(role("metadata")).alias("n_metadata"))
    return (captures.groupBy("record_id").agg(F.min(F.struct(*body)).alias("capture"))
            .join(companions.withColumnRenamed("capture_id", "record_id"), "record_id", "left")
            .withColumn("n_metadata", F.coalesce("n_metadata", F.lit(0))))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to web archives and read back: how it was stored, and its payload's digest."""
    folder = scratch_dir(spark, "archive")
    write_archive(read_table(spark, tables, "pages"), folder)
    page_id = F.regexp_extract("metadata.fields", r"page-id: (-?\d+)", 1)
    captures = staged(assemble_captures(staged(read_archive(spark, folder), "records")).select(
        F.when(page_id != "", page_id.cast("bigint")).alias("page_id"), "capture.*").drop("fields"), "captures")
    revisits = captures.where("record_type = 'revisit'")
    referred = revisits.groupBy("refers_to").agg(F.count(F.lit(1)).alias("revisits"))
    origins = captures.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("origin")).join(referred, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return captures.where("record_type != 'revisit'").select(*columns, F.lit(None).cast("bigint").alias("refers_to"), "target_uri").unionByName(
        attach(revisits, origins, "refers_to", "revisits", revisits.count()).select(*columns, F.col("origin").alias("refers_to"), "target_uri"))
