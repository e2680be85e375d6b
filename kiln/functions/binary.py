"""Binary encodings built from Spark expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def be_bytes_to_long(b) -> Column:
    """Big-endian two's-complement bytes (up to 8) to a signed long."""
    return F.conv(F.hex(_col(b)), 16, -10).cast("long")


def be_uint32_at(b, pos) -> Column:
    """Four bytes at 1-based ``pos`` read as a big-endian unsigned int (long)."""
    return F.conv(F.hex(_col(b).substr(pos, F.lit(4))), 16, 10).cast("long")


def int32_be(n) -> Column:
    """A non-negative int as four big-endian bytes."""
    return F.unhex(F.lpad(F.hex(_col(n)), 8, "0"))


def byte(v) -> Column:
    """One byte holding ``v`` (0-255)."""
    return F.unhex(F.lpad(F.hex(_col(v)), 2, "0"))


def empty() -> Column:
    """A zero-length binary value."""
    return F.lit(bytearray())


def varint(n) -> Column:
    """Base-128 varint bytes of a non-negative int below 2**35, as protobuf
    writes lengths: seven bits per byte, low group first, high bit = more."""
    n = _col(n).cast("long")
    parts = []
    for i in range(5):
        group = F.shiftright(n, 7 * i).bitwiseAND(0x7F)
        more = F.shiftright(n, 7 * (i + 1)) > 0
        b = byte(F.when(more, group.bitwiseOR(0x80)).otherwise(group))
        parts.append(b if i == 0 else F.when(F.shiftright(n, 7 * i) > 0, b).otherwise(empty()))
    return F.concat(*parts)


def length_framed(*texts) -> Column:
    """Each text as a 4-byte big-endian byte length and its UTF-8 bytes; a null
    text is written as length 0."""
    parts = []
    for t in texts:
        data = F.coalesce(F.encode(_col(t), "UTF-8"), empty())
        parts += [int32_be(F.octet_length(data)), data]
    return F.concat(*parts)


def protobuf_strings(*fields: tuple[int, object]) -> Column:
    """A protobuf message of length-delimited string fields ``(number, column)``
    in the order given; a null field is left out."""
    parts = []
    for number, col in fields:
        data = F.encode(_col(col), "UTF-8")
        tag = byte(F.lit((number << 3) | 2))
        parts.append(F.coalesce(F.concat(tag, varint(F.octet_length(data)), data), empty()))
    return F.concat(*parts)
