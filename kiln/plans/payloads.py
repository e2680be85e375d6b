"""Message payload encodings: length-framed records and protobuf records,
written from tables and read back into typed tables with rejects.

Framing and protobuf writing are pure Spark expressions. Protobuf reading
needs a loop over fields, so it runs a small parser over Arrow batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.binary import be_uint32_at, length_framed, protobuf_strings
from kiln.operators.columns import with_computed
from kiln.operators.rejects import stored_apart, told_apart
from kiln.session import read_table, run_dir

INT32_LIMIT = 2**31


def export_framed(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``key, payload`` where the payload frames each field as a 4-byte length
    and UTF-8 bytes (a null field as length 0)."""
    return df.select(key, length_framed(*fields).alias("payload"))


def parse_framed(records: DataFrame, fields=("name", "address")) -> DataFrame:
    """Adds two length-framed text fields from ``value`` and a ``reject_reason``.

    A null value gives null fields. Values under eight bytes, negative lengths,
    lengths past the end and invalid UTF-8 are rejects with a reason; bytes
    after the second field are ignored.
    """
    v = F.col("value")
    sizes = with_computed(records, {"_len": F.octet_length(v), "_n": be_uint32_at(v, F.lit(1))})
    # Lengths are used as positions only once known to lie inside the value.
    n_ok = (F.col("_n") < INT32_LIMIT) & (F.col("_n") + 8 <= F.col("_len"))
    sizes = with_computed(sizes, {"_ns": F.when(n_ok, F.col("_n")).cast("int")})
    sizes = with_computed(sizes, {"_m": be_uint32_at(v, F.col("_ns") + 5)})
    m_ok = (F.col("_m") < INT32_LIMIT) & (F.col("_ns") + F.col("_m") + 8 <= F.col("_len"))
    sizes = with_computed(sizes, {"_ms": F.when(m_ok, F.col("_m")).cast("int")})
    texts = with_computed(
        sizes,
        {
            "_a": F.try_validate_utf8(v.substr(F.lit(5), F.col("_ns")).cast("string")),
            "_b": F.try_validate_utf8(v.substr(F.col("_ns") + 9, F.col("_ms")).cast("string")),
        },
    )
    reason = (
        F.when(v.isNull(), F.lit(None))
        .when(F.col("_len") < 8, F.lit("shorter than 8 bytes"))
        .when(F.col("_n") >= INT32_LIMIT, F.lit("negative length"))
        .when(F.col("_n") + 8 > F.col("_len"), F.lit("length past the end"))
        .when(F.col("_m") >= INT32_LIMIT, F.lit("negative length"))
        .when(F.col("_n") + F.col("_m") + 8 > F.col("_len"), F.lit("length past the end"))
        .when(F.col("_a").isNull() | F.col("_b").isNull(), F.lit("invalid UTF-8"))
    )
    return with_computed(
        texts,
        {
            "reject_reason": reason,
            fields[0]: F.when(v.isNotNull(), F.col("_a")),
            fields[1]: F.when(v.isNotNull(), F.col("_b")),
        },
    ).drop("_len", "_n", "_ns", "_m", "_ms", "_a", "_b")


def ingest_framed(records: DataFrame, fields=("name", "address")) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of :func:`parse_framed`."""
    return told_apart(parse_framed(records, fields), rejects_drop=fields)


def export_protobuf(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``key, payload`` with field ``i + 1`` holding ``fields[i]`` as a string."""
    return df.select(key, protobuf_strings(*[(i + 1, f) for i, f in enumerate(fields)]).alias("payload"))


class MalformedMessage(ValueError):
    pass


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    for i in range(10):
        if pos >= len(buf):
            raise MalformedMessage("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << (7 * i)
        if not b & 0x80:
            return result, pos
    raise MalformedMessage("varint longer than 10 bytes")


def parse_string_fields(buf: bytes, wanted: tuple[int, ...]) -> list[str | None]:
    """Values of the wanted string fields of one protobuf message.

    Unknown fields are skipped by wire type; a repeated field keeps its last
    value. Truncation, a bad varint, a wrong wire type for a wanted field or
    invalid UTF-8 raise :class:`MalformedMessage`.
    """
    values: dict[int, str | None] = dict.fromkeys(wanted)
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        number, wire = key >> 3, key & 7
        if number == 0:
            raise MalformedMessage("field number 0")
        data = None
        if wire == 0:
            _, pos = _varint(buf, pos)
        elif wire == 1:
            pos += 8
        elif wire == 5:
            pos += 4
        elif wire == 2:
            size, pos = _varint(buf, pos)
            data = buf[pos : pos + size]
            pos += size
        else:
            raise MalformedMessage(f"unsupported wire type {wire}")
        if pos > end:
            raise MalformedMessage("truncated field")
        if number in values:
            if wire != 2:
                raise MalformedMessage(f"wrong wire type for field {number}")
            try:
                values[number] = data.decode("utf-8")
            except UnicodeDecodeError as e:
                raise MalformedMessage("invalid UTF-8") from e
    return [values[n] for n in wanted]


def parse_protobuf(records: DataFrame, fields=("name", "address")) -> DataFrame:
    """Protobuf string fields 1.. of ``value``, parsed in Arrow batches.

    One row for each ``partition, offset`` with a ``reject_reason``; a null
    value gives null fields.
    """
    numbers = tuple(range(1, len(fields) + 1))
    schema = "partition int, offset bigint, " + ", ".join(f"{f} string" for f in fields) + ", reject_reason string"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for value in pdf["value"]:
                if value is None:
                    rows.append([None] * len(fields) + [None])
                    continue
                try:
                    rows.append(parse_string_fields(bytes(value), numbers) + [None])
                except MalformedMessage as e:
                    rows.append([None] * len(fields) + [str(e)])
            out = pd.DataFrame(rows, columns=[*fields, "reject_reason"])
            out.insert(0, "offset", pdf["offset"].to_numpy())
            out.insert(0, "partition", pdf["partition"].to_numpy())
            yield out

    return records.select("partition", "offset", "value").mapInPandas(parse, schema)


def ingest_protobuf(records: DataFrame, fields=("name", "address")) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of :func:`parse_protobuf`."""
    return told_apart(parse_protobuf(records, fields), rejects_drop=fields)


# ---------------------------------------------------------------- jobs over a data folder


def export_framed_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Frames ``name`` then ``op`` of every change row, writes the payload
    dataset and returns it read back."""
    out = out or run_dir(spark, "framed")
    path = os.path.join(out, "payloads")
    export_framed(read_table(spark, tables, "user_info_ops"), "seq", ["name", "op"]).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def ingest_framed_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Parses every payload once; rows and rejects are stored side by side."""
    out = out or run_dir(spark, "framed-ingest")
    records = read_table(spark, tables, "topic_records").where(F.col("topic") == "companies")
    ok, _ = stored_apart(parse_framed(records.select("partition", "offset", "value")), os.path.join(out, "ingested"))
    return ok.select("partition", "offset", "name", "address")


def export_protobuf_job(spark: SparkSession, tables: str) -> DataFrame:
    return export_protobuf(read_table(spark, tables, "user_info_ops"), "seq", ["name", "op"])


def ingest_protobuf_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """As :func:`ingest_framed_job`."""
    out = out or run_dir(spark, "protobuf-ingest")
    records = read_table(spark, tables, "topic_records").where(F.col("topic") == "companies-pb")
    return stored_apart(parse_protobuf(records), os.path.join(out, "ingested"))[0]
