"""Writing pages to WARC archives and reading them back whole.

A record longer than a segment is split into continuation records, which may end
up in any archive.  Reading groups them by the identifier of their origin, puts
them in order, checks the total length and undoes the chunked transfer coding.
A page whose content another record already has is stored as a revisit of that one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.storage import broadcast_if_small, new_path, read_table, saved

SEGMENT_BYTES = 65_536  # of a record's block
ARCHIVE_RECORDS = 10_000  # in one file at most
CHUNK_BYTES = 8192  # of the chunked transfer coding
REVISIT_BYTES = 1000  # smaller payloads are always stored

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("payload_sha1", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("block", T.BinaryType()),
    ]
)


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _header(fields: list[tuple[str, object]]) -> bytes:
    # A line break inside a value would end the field.
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def warc_records(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> list[bytes]:
    """The WARC records of one page, without the two line breaks that end each."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    about = [("WARC-Target-URI", uri), ("WARC-Date", date), ("Content-Type", "application/http;msgtype=response")]
    named = [("WARC-Record-ID", record_id), ("WARC-Payload-Digest", digest)]
    if refers_to:
        kind = [("WARC-Type", "revisit"), ("WARC-Refers-To", refers_to), ("WARC-Profile", SAME_PAYLOAD)]
        return [_header([*kind, *named, *about, ("Content-Length", len(HTTP_HEAD))]) + HTTP_HEAD]
    block = HTTP_HEAD + _chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        return [_header([("WARC-Type", "response"), *named, *about, ("Content-Length", len(block))]) + block]
    records = [_header([("WARC-Type", "response"), *named, *about, ("WARC-Segment-Number", 1), ("Content-Length", len(parts[0]))]) + parts[0]]
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        place = [("WARC-Segment-Number", n), ("WARC-Segment-Origin-ID", record_id), ("WARC-Segment-Total-Length", total)]
        own = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{record_id[:-1]}:{n}>"), *about[:2]]
        records.append(_header([*own, *place, ("Content-Length", len(part))]) + part)
    return records


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _records(ids: pa.Array, uris: pa.Array, payloads: pa.Array, refers_to: pa.Array, dates: pa.Array) -> pa.Array:
    rows = zip(ids, uris, payloads, refers_to, dates)
    return pa.array([warc_records(*(x.as_py() for x in row)) for row in rows], pa.list_(pa.binary()))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) to gzip-compressed WARC files in the new folder ``path``.

    Of pages with equal content of at least 1000 bytes, that with the largest page_id
    is a response and the others revisit it.  A null html is an empty payload and a null
    url leaves its field out.  page_id must be unique; rows without one are not written.
    """
    record = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    rows = pages.filter("page_id is not null").select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    long = rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
    shared = long.agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    rows = rows.join(broadcast_if_small(saved(shared, "shared-payloads")), "digest", "left")
    refers_to = F.when(F.col("first") != F.col("page_id"), record("first"))
    date = F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = rows.select(F.explode(_records(record("page_id"), "url", "payload", refers_to, date)).alias("record"))
    # A record is a line to the text writer, which ends each with the two line breaks that WARC asks for.
    out = records.select(F.col("record").cast("string")).write
    out.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def parse_archive(data: bytes) -> Iterator[dict[str, object]]:
    """The records of one gzip-compressed archive, with lower-case field names and ``block``."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as f:
        while line := f.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a WARC record does not start where the one before it ends")
            record: dict[str, object] = {}
            while line := f.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                record[name.lower()] = value.strip()
            record["block"] = f.read(int(record["content-length"]))
            if len(record["block"]) != int(record["content-length"]):
                raise ValueError("an archive ends inside a record")
            yield record


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda x: int(x) if x is not None else None
    types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column(0):
            rows: list[tuple] = []
            size = 0
            for r in parse_archive(content.as_py()):
                digest = r.get("warc-payload-digest", "")
                sha1 = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None
                origin = r.get("warc-segment-origin-id", r["warc-record-id"])
                place = number(r.get("warc-segment-number")), number(r.get("warc-segment-total-length"))
                rows.append((r["warc-record-id"], r["warc-type"], r.get("warc-target-uri"), r.get("warc-refers-to"), sha1, origin, *place, r["block"]))
                size += len(r["block"])
                if size > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], RECORD.names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], RECORD.names)


def http_payload(blocks: list[bytes]) -> bytes | None:
    """The body of an HTTP response given in parts, without chunked coding; None if it is broken off."""
    head, found, body = b"".join(blocks).partition(b"\r\n\r\n")
    if not found:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0:
            return None
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        at = end + 2 + size + 2
        if at > len(body):
            return None
        out.append(body[end + 2 : at - 2])


@F.arrow_udf(T.BinaryType())
def _payload(blocks: pa.Array) -> pa.Array:
    return pa.array([None if b is None else http_payload(b) for b in blocks.to_pylist()], pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in the folder ``path``, with segments put together.

    Returns record_id, record_type (response or revisit), target_uri, refers_to,
    payload_sha1 (as the record states it) and payload.  The payload of a revisit is
    null, and so is that of a response whose segments are missing, do not add up to the
    stated length or break off.  An empty folder gives no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(_parse, RECORD)
    plain = ["record_id", "record_type", "target_uri", "refers_to", "payload_sha1"]
    whole = records.filter("segment is null").withColumn("blocks", F.when(F.col("record_type") == "response", F.array("block")))

    segments = records.filter("segment is not null").groupBy("origin").agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in plain),
        F.max("total_bytes").alias("total_bytes"),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"),
    )
    size = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    complete = (F.element_at("parts", -1)["segment"] == F.size("parts")) & (size == F.col("total_bytes"))
    segments = segments.withColumn("blocks", F.when(complete, F.col("parts.block")))
    return whole.select(*plain, "blocks").unionByName(segments.select(*plain, "blocks")).select(*plain, _payload("blocks").alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page after a round trip through WARC archives."""
    path = new_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    rows = read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    rows = saved(rows, "archived-pages")
    # A revisit's content is that of the response it refers to.
    sizes = rows.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest")
    )
    again = rows.filter("record_type = 'revisit'")
    used = sizes.join(again.select("refers_to").distinct(), "refers_to", "left_semi")
    again = again.join(used, "refers_to", "left").withColumns({"payload_bytes": F.col("_bytes"), "payload_digest": F.col("_digest")})
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return rows.filter("record_type = 'response'").select(columns).unionByName(again.select(columns))
