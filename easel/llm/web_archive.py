"""Web archives (WARC): writing pages as records, and reading records back whole.

A response is stored as it came over HTTP, in chunked transfer framing. A record longer than the
segment size continues in further records, which name the first as their origin. A payload that is
already archived is stored as a revisit of the first record with it. Reading groups the segments of
a record by origin, puts them in order, verifies the total length and takes the framing off.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.session import run_folder

CRLF = "\r\n"
CHUNK_BYTES = 1 << 14
SEGMENT_BYTES = 1 << 16
RECORDS_PER_FILE = 4096
#: Smaller payloads are stored again rather than as revisits.
LEAST_REVISIT_BYTES = 100
_ID = "urn:page:"
_RECORD = (
    "record_id string, record_type string, refers_to string, uri string, origin_id string, "
    "segment int, total_length long, block binary"
)


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload a page with a smaller id has too."""
    payload = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha2(payload, 256).alias("_digest"))
    first = digests.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    return (
        digests.join(first.where("_n > 1"), "_digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    )


def _pieces(data, size: int):
    """A binary column cut into pieces of ``size`` bytes; empty data is one empty piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(data), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))


def _joined(pieces):
    """An array of binary pieces as one; joining them as text copies each byte once and keeps it as it is."""
    return F.array_join(F.transform(pieces, lambda p: p.cast("string")), "").cast("binary")


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) as gzip-compressed files in ``path``.

    Null html is an empty payload and a null url an empty one. Of pages with equal payloads, the one
    with the smallest id is the response. Rows without ``page_id`` can't be referred to: they are
    left out. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html").where("page_id is not null")
    seen = revisits(pages).withColumnRenamed("page_id", "_id")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    framed = F.transform(
        F.when(F.octet_length(payload) > 0, _pieces(payload, CHUNK_BYTES)).otherwise(F.array().cast("array<binary>")),
        lambda c: F.concat(F.hex(F.octet_length(c)).cast("binary"), F.lit(CRLF).cast("binary"), c, F.lit(CRLF).cast("binary")),
    )
    head = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
    response = F.concat(
        F.lit(f"{head}Transfer-Encoding: chunked{CRLF}{CRLF}").cast("binary"),
        _joined(framed),
        F.lit(f"0{CRLF}{CRLF}").cast("binary"),
    )
    block = F.when(F.col("refers_to").isNull(), response).otherwise(F.lit(head + CRLF).cast("binary"))
    rows = (
        pages.join(seen, pages["page_id"] == seen["_id"], "left")
        .select("page_id", "url", "refers_to", F.sha2(payload, 256).alias("digest"), block.alias("block"))
        .select("*", F.octet_length("block").alias("total"), F.posexplode(_pieces(F.col("block"), segment_bytes)).alias("k", "piece"))
    )

    def field(name, value, when=None):
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))
        return line if when is None else F.when(when, line).otherwise("")

    record = F.concat(F.lit(f"<{_ID}"), F.col("page_id"), F.lit(">"))
    split, first = F.col("total") > segment_bytes, F.col("k") == 0
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        field("WARC-Record-ID", F.when(first, record).otherwise(F.concat(F.lit(f"<{_ID}"), "page_id", F.lit("/"), F.col("k") + 1, F.lit(">")))),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"), first),
        field("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("refers_to"), F.lit(">")), F.col("refers_to").isNotNull()),
        field("WARC-Segment-Number", F.col("k") + 1, split),
        field("WARC-Segment-Origin-ID", record, ~first),
        field("WARC-Segment-Total-Length", F.col("total"), split & ((F.col("k") + 1) * segment_bytes >= F.col("total"))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("piece")),
        F.lit(CRLF),
    )
    (
        rows.select(F.concat(header.cast("binary"), "piece").cast("string").alias("value"))
        .write.option("lineSep", CRLF + CRLF).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and block of each record in an archive, one at a time."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without chunked transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk's length is wrong")
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _opened(data: bytes) -> BinaryIO:
    """An archive's content, unpacked as it is read."""
    return gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each stored record in the archive files of ``path``, segments apart."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
            ("origin_id", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary()),
        ])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for f, block in parse_records(_opened(content.as_py())):
                    number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                    rows.append((
                        f.get("warc-record-id"), f.get("warc-type"), f.get("warc-refers-to"), f.get("warc-target-uri"),
                        f.get("warc-segment-origin-id"), int(number) if number else None, int(total) if total else None, block,
                    ))
                    if len(rows) == 512:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, _RECORD)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Whole records: ``record_id, record_type, refers_to, uri, payload``.

    Segments may lie in any order and in different files, and a segmented record that is stored more than
    once is one row. ``payload`` is null for revisits. A record
    whose segments are not complete and of the stated total length fails the read.
    """
    records = read_records(spark, path)
    parts = records.where("segment is not null").withColumn("_record", F.coalesce("origin_id", "record_id"))
    first = F.col("segment") == 1
    joined = (
        parts.groupBy("_record").agg(
            *[F.max(F.when(first, F.col(c))).alias(c) for c in ("record_type", "refers_to", "uri")],
            F.max("total_length").alias("_total"), F.max("segment").alias("_last"),
            F.array_distinct(F.sort_array(F.collect_list(F.struct("segment", "block")))).alias("_parts"),
        )
        .withColumn("block", _joined(F.col("_parts.block")))
    )
    whole = (F.size("_parts") == F.col("_last")) & F.col("_total").eqNullSafe(F.octet_length("block"))
    problem = F.concat(F.lit("segments are missing or of the wrong length: "), "_record")
    joined = joined.select(
        F.col("_record").alias("record_id"), "record_type", "refers_to", "uri",
        F.when(whole, F.col("block")).otherwise(F.raise_error(problem).cast("binary")).alias("block"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(1).to_pylist()
            bodies = [None if k == "revisit" else http_payload(b.as_py()) for k, b in zip(kinds, batch.column(4), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(bodies, pa.binary())],
                names=["record_id", "record_type", "refers_to", "uri", "payload"],
            )

    return (
        records.where("segment is null").select(*joined.columns).unionByName(joined)
        .mapInArrow(decode, "record_id string, record_type string, refers_to string, uri string, payload binary")
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each page's stored record."""
    path = run_folder(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), path)

    def page(column):
        return F.regexp_extract(column, f"{_ID}(-?[0-9]+)>", 1).cast("long")

    stored = read_archive(spark, path).select(
        page("record_id").alias("page_id"), "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    )
    responses = stored.where("record_type = 'response'")
    original = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    again = stored.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(original, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(again.select(columns))
