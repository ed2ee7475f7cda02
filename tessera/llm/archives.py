"""Web archives (WARC): write crawled pages, repeated payloads as revisits, and read them back.

Only headers are shuffled by payload digest.  The newest record of each payload
stays a response; the others become revisit records that refer to it and carry
no payload.  Spark's text writer puts records down with its usual commit, so a
retried task leaves no half-written archive.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import read_table

#: Records in one archive file, so that a file fits in a task's memory.
RECORDS_PER_FILE = 5_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base 32, as archives state it."""
    sha = F.sha1(payload)
    # Five hexadecimal digits are 20 bits, that is, four digits of base 32.
    groups = [F.lpad(F.conv(F.substring(sha, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) as records: page_id, url, payload, digest, refers_to.

    Of equal payloads of at least ``least_bytes`` the one with the largest
    page_id is the original, which ``refers_to`` names in the others.  A null
    payload is empty.  A row without page_id stays an original.
    """
    records = (pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
               .withColumn("digest", payload_digest(F.col("payload"))))
    headers = records.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("page_id").alias("_copies"))
    revisits = (headers.join(originals.where("_copies > 1"), "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    # A page_id may come again with another payload, which is no revisit.
    return records.join(revisits, ["page_id", "digest"], "left").select(*records.columns, "refers_to")


def write_archives(records: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write records from ``resolve_revisits`` as gzip-compressed archive files with fresh headers."""
    revisit = F.col("refers_to").isNotNull()

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def uri(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    length = F.lit(len(_HTTP)) + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", uri("page_id")), field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, uri("refers_to"))),
        field("WARC-Profile", F.when(revisit, _IDENTICAL)),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", length.cast("string")), F.lit("\r\n" + _HTTP))
    body = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    (records.select(F.concat(head, body).alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and payload of each record of one archive file."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        yield fields, block.partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of all archives under ``path``: page_id, record_type, refers_to, digest, payload_bytes[, payload]."""
    names = ["page_id", "record_type", "refers_to", "digest", "payload_bytes"] + ["payload"] * with_payload

    def number(uri: str) -> int | None:
        digits = uri.strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for fields, payload in parse_archive(data):
                    rows.append((number(fields["warc-record-id"]), fields["warc-type"],
                                 number(fields.get("warc-refers-to", "")),
                                 fields["warc-payload-digest"].removeprefix("sha1:"), len(payload),
                                 *[payload] * with_payload))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, record_type string, refers_to long, digest string, payload_bytes long"
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInPandas(records, schema + ", payload binary" * with_payload))


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives under ``path`` and return what reading them gives.

    One row per page: page_id, payload_bytes, payload_digest, record_type,
    refers_to.  A revisit's payload is that of the response it refers to.
    """
    write_archives(resolve_revisits(pages, least_bytes), path)
    records = read_archives(pages.sparkSession, path, with_payload=False)
    responses = (records.where("record_type = 'response'")
                 .groupBy(F.col("page_id").alias("refers_to"), "digest").agg(F.max("payload_bytes").alias("_bytes")))
    # A page_id may stand for several payloads; only the one with the same digest is referred to.
    full = records.join(responses, ["refers_to", "digest"], "left")
    return full.select("page_id", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"),
                       F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def run_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, repeated payloads as revisits, and list what the archives hold."""
    return archive_pages(read_table(spark, tables, "pages"), run_folder(spark, "archives"))
