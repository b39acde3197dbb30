"""Web archives: pages written as WARC 1.1 records and read back, segments put together again.

Writing: a page whose payload an earlier page has already (by SHA-1) becomes a
`revisit` that refers to it. The others are `response` records with an HTTP
head and chunked transfer framing; a payload over the segment size goes on in
`continuation` records. Records are text rows that end with two line ends, so
Spark's own text writer makes the files, on any file system.

Reading: files are parsed record by record along their Content-Length.
Segments are grouped by origin record, ordered by segment number and checked
against the total length, then the transfer framing is decoded. Only segments
are shuffled.

A null payload is an empty one. A record with missing segments or broken
framing comes back with a null payload. Ids are unique and not null.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 64 * 1024
RECORDS_PER_FILE = 20_000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD_DDL = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "origin_id string, segment int, total_length long, block binary"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as archives write digests."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Writes one record for each page, and continuations of long ones, under `path`."""
    pages = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce(F.col(payload_col).cast("string").cast("binary"), F.lit(b"")).alias("payload"),
    )
    digests = pages.select("id", base32_sha1(F.col("payload")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(first, "digest").where("id <> first").select("id", "first")

    def name(c: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))

    def line(key: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    n = F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / segment_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(F.col("payload"), (i - 1) * segment_bytes + 1, F.lit(segment_bytes)))
    records = pages.join(revisits, "id", "left").select(
        "id",
        "url",
        "first",
        base32_sha1(F.col("payload")).alias("digest"),
        n.alias("n"),
        F.octet_length("payload").alias("bytes"),
        F.posexplode(F.when(F.col("first").isNull(), cut).otherwise(F.array(F.lit(b"")))).alias("i", "data"),
    )
    size = F.octet_length("data")
    opening = F.when(F.col("i") == 0, HTTP_HEAD).otherwise("")
    chunk = F.when(size > 0, F.concat(F.lower(F.hex(size)).cast("binary"), F.lit(b"\r\n"), F.col("data"), F.lit(b"\r\n"))).otherwise(F.lit(b""))
    last = F.col("i") == F.col("n") - 1
    block = F.concat(opening.cast("binary"), chunk, F.when(last, F.lit(b"0\r\n\r\n")).otherwise(F.lit(b"")))
    records = records.withColumn("block", F.when(F.col("first").isNull(), block).otherwise(F.lit(b"")))
    # Length of all segments: the head, the payload, a size line and two line ends for each chunk, and the last chunk.
    rest = F.col("bytes") - (F.col("n") - 1) * segment_bytes
    total = F.col("bytes") + len(HTTP_HEAD) + 5 + (F.col("n") - 1) * (len(f"{segment_bytes:x}") + 4) + F.length(F.hex(rest)) + 4
    split, later = F.col("first").isNull() & (F.col("n") > 1), F.col("i") > 0
    record_id = F.when(later, F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(":"), F.col("i") + 1, F.lit(">")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("first").isNotNull(), "revisit").when(later, "continuation").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(record_id, name(F.col("id")))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.when(F.col("url") != "", F.col("url"))),
        line("WARC-Payload-Digest", F.when(~later, F.concat(F.lit("sha1:"), "digest"))),
        line("WARC-Refers-To", name(F.col("first"))),
        line("WARC-Segment-Number", F.when(split, F.col("i") + 1)),
        line("WARC-Segment-Origin-ID", F.when(later, name(F.col("id")))),
        line("WARC-Segment-Total-Length", F.when(split & last, total)),
        line("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
    )
    rows = records.select(F.concat(head.cast("binary"), "block").cast("string").alias("value"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[dict[str, object]]:
    """The records of an archive file, plain or compressed, as rows of RECORD_DDL."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        stop = start + int(head["content-length"])
        number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
        yield {
            "record_id": head.get("warc-record-id"),
            "record_type": head.get("warc-type"),
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to"),
            "payload_digest": head.get("warc-payload-digest"),
            "origin_id": head.get("warc-segment-origin-id"),
            "segment": int(number) if number else None,
            "total_length": int(total) if total else None,
            "block": data[start:stop],
        }
        at = data.find(b"WARC/", stop)


def http_payload(block: bytes | None) -> bytes | None:
    """The body of an HTTP response, without chunked transfer framing; None if it is broken or incomplete."""
    if block is None:
        return None
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at : max(end, at)].split(b";")[0].strip()
        if end < 0 or not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return None
        n = int(size, 16)
        if n == 0:
            return b"".join(parts)
        if body[end + 2 + n : end + 4 + n] != b"\r\n":
            return None
        parts.append(body[end + 2 : end + 2 + n])
        at = end + 4 + n


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records under `path`, with the decoded payload of each response."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                rows: list[dict[str, object]] = []
                held = 0
                for row in parse_records(data.as_py()):
                    rows.append(row)
                    held += len(row["block"])
                    if held > 16 << 20 or len(rows) == 5_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            revisit = [t == "revisit" for t in batch["record_type"].to_pylist()]
            payload = [None if r else http_payload(b.as_py()) for r, b in zip(revisit, batch["block"], strict=True)]
            yield batch.drop_columns(["block"]).append_column("payload", pa.array(payload, pa.binary()))

    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORD_DDL.split(", ")])
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(parse, RECORD_DDL)
    kept = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    whole = records.where(F.col("segment").isNull()).select(*kept, "block")
    segments = records.where(F.col("segment").isNotNull())
    grouped = segments.groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept[1:]),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.sum(F.octet_length("block")).alias("found"),
    )
    in_order = F.col("parts.segment") == F.sequence(F.lit(1), F.size("parts"))
    joined = F.unhex(F.array_join(F.transform("parts.block", F.hex), ""))
    complete = F.when(in_order & (F.col("found") == F.col("total_length")), joined)
    return whole.unionByName(grouped.select(*kept, complete.alias("block"))).mapInArrow(
        decode, ", ".join(f"{c} string" for c in kept) + ", payload binary"
    )
