"""Web archives (WARC 1.1) written from and read into a table of record chunks.

A payload is a sequence of rows (record id, chunk number, bytes), never one
value: a record of many gigabytes passes through a task a megabyte at a time.
Each row read back carries the length and the SHA-1 digest of the payload up to
and including its chunk, so the last row vouches for the whole record.

Each task writes gzip-compressed archives with one member per record, and lists
them in a manifest. An archive left behind by a lost or repeated task is not in
the manifest and is never read. Payloads that occur again are stored once; the
other records refer to that response and keep its length and digest.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import read_table, run_dir

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 28  # a new archive begins after so many compressed bytes
LEAST_REVISIT = 1000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {}\r\n\r\n"
_CHUNKS = "record_id long, part int, last boolean, data binary, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"


def _urn(record_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=record_id % (1 << 64))}>"


def _record_id(urn: str) -> int:
    value = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return value - (1 << 64) if value >> 63 else value


def to_chunks(df: DataFrame, record_id: str, url: str, payload: str, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """The chunk table of a table with one payload a row, ready to be archived.

    Of equal payloads of ``least_revisit`` bytes or more, the one with the
    largest id is a response; the others are revisits without data. A null
    payload is empty. Rows with a null id are left out; of rows with equal ids
    each is a record.
    """
    body = F.encode(F.coalesce(F.col(f"`{payload}`"), F.lit("")), "UTF-8")
    rows = df.where(F.col(f"`{record_id}`").isNotNull())
    rows = rows.select(F.col(f"`{record_id}`").cast("long").alias("record_id"), F.col(f"`{url}`").alias("url"), body.alias("body"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("body").cast("long"), "payload_digest": F.sha1("body")})
    # Only payloads that occur again are kept here. Stored first, so that Spark knows the size before it plans the join.
    path = run_dir(df.sparkSession, "warc-repeated")
    large = rows.where(F.col("payload_bytes") >= least_revisit).groupBy("payload_digest")
    large.agg(F.max("record_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").write.parquet(path)
    rows = rows.join(df.sparkSession.read.parquet(path), "payload_digest", "left")
    refers = F.when((F.col("payload_bytes") >= least_revisit) & (F.col("response") != F.col("record_id")), F.col("response"))
    rows = rows.withColumn("refers_to", refers)
    last = F.when(F.col("refers_to").isNotNull() | (F.col("payload_bytes") == 0), F.lit(0)).otherwise(F.floor((F.col("payload_bytes") - 1) / CHUNK)).cast("int")
    data = F.when(F.col("refers_to").isNull(), F.substring("body", F.col("part") * CHUNK + 1, F.lit(CHUNK))).otherwise(F.lit(b""))
    parts = rows.withColumn("final", last).withColumn("part", F.explode(F.sequence(F.lit(0), "final")))
    return parts.select("record_id", "url", "part", (F.col("part") == F.col("final")).alias("last"), data.alias("data"), "payload_bytes", "payload_digest", "refers_to")


def write_archives(chunks: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Writes archives into a shared folder and returns their manifest (path, records).

    The chunks of a record must follow one another within a partition, as
    ``to_chunks`` gives them.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def header(row: dict) -> bytes:
        http = _HTTP.format(row["payload_bytes"]).encode()
        revisit = row["refers_to"] is not None
        lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(row['record_id'])}", f"WARC-Date: {stamp}"]
        if row["url"]:
            lines.append("WARC-Target-URI: " + row["url"].replace("\r", "%0D").replace("\n", "%0A"))
        lines.append("WARC-Payload-Digest: sha1:" + b32encode(bytes.fromhex(row["payload_digest"])).decode())
        if revisit:
            lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_urn(row['refers_to'])}"]
        lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
        return "\r\n".join([*lines, "", ""]).encode() + http

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, records, member = None, "", 0, None
        listed = lambda: pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], names=["path", "records"])
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if out is not None and out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        yield listed()
                        out = None
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out, path, records = store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}", 0
                    member = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(member.compress(header(row)))
                out.write(member.compress(row["data"]))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    records += 1
        if out is not None:
            out.close()
            yield listed()

    manifest = run_dir(chunks.sparkSession, "warc-manifest")
    chunks.mapInArrow(write, "path string, records long").write.parquet(manifest)
    return chunks.sparkSession.read.parquet(manifest)


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_record_chunks(stream, with_data: bool = True) -> Iterator[tuple]:
    """The rows of ``_CHUNKS`` of every response and revisit in an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        record = _headers(stream)
        length, kind = int(record["content-length"]), record["warc-type"]
        if kind not in ("response", "revisit"):
            while length and (skipped := stream.read(min(length, CHUNK))):
                length -= len(skipped)
            continue
        told = b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex()
        refers = _record_id(record["warc-refers-to"]) if "warc-refers-to" in record else None
        status = stream.readline()
        http = _headers(stream)
        record_id, total = _record_id(record["warc-record-id"]), int(http["content-length"])
        if kind == "revisit":
            yield record_id, 0, True, b"", total, told, kind, refers, True
            continue
        digest, seen, part = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(CHUNK, total - seen))
            digest.update(data)
            seen += len(data)
            last = seen == total or not data
            so_far = digest.hexdigest()
            yield record_id, part, last, data if with_data else None, seen, so_far, kind, refers, not last or (seen == total and so_far == told and bool(status))
            part += 1
            if last:
                break


def read_archives(manifest: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of all archives of a manifest, one task an archive.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and
    including the chunk; on rows with ``last`` they are those of the record. A
    revisit is one row with the figures of the payload it refers to. ``intact``
    is false on the last chunk of a record whose payload is cut short or does
    not have the digest that the archive states.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.int64()), ("part", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_record_chunks(stream, with_data):
                        rows.append(row)
                        size += len(row[3] or b"") + 200
                        if size > 4 * CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    paths = manifest.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, _CHUNKS)


def archive_job(spark: SparkSession, tables: str) -> DataFrame:
    """Archives every page, reads the archives back and returns what they hold of each record."""
    pages = read_table(spark, tables, "pages")
    manifest = write_archives(to_chunks(pages, "page_id", "url", "html"), run_dir(spark, "warc"))
    records = read_archives(manifest, with_data=False).where("last")
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
