"""Key hashing as message producers do it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

_M = np.uint32(0x5BD1E995)
_SEED = np.uint32(0x9747B28C)


def murmur2_hashes(keys: pa.Array) -> np.ndarray:
    """32-bit MurmurHash2 (seed 0x9747b28c) of each binary key as a signed int,
    the hash the common producer client uses to pick a partition for a key.

    All keys advance together, four bytes a step; a null key counts as empty.
    """
    keys = keys.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset : keys.offset + len(keys) + 1]
    held = keys.buffers()[2]
    data = np.append(np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8), np.zeros(4, np.uint8)).astype(np.uint32)
    at, length = offsets[:-1], np.diff(offsets)
    h = _SEED ^ length.astype(np.uint32)
    for step in range(int(length.max(initial=0)) // 4):
        row = np.flatnonzero(length >= 4 * step + 4)
        first = at[row] + 4 * step
        k = data[first] | data[first + 1] << 8 | data[first + 2] << 16 | data[first + 3] << 24
        k = k * _M
        h[row] = h[row] * _M ^ (k ^ k >> 24) * _M
    rest, tail = length % 4, at + length // 4 * 4
    for byte in (2, 1, 0):
        row = np.flatnonzero(rest > byte)
        h[row] ^= data[tail[row] + byte] << 8 * byte
    h = np.where(rest > 0, h * _M, h)
    h = (h ^ h >> 13) * _M
    return (h ^ h >> 15).view(np.int32)


def murmur2(data: bytes) -> int:
    """The hash of one key."""
    return int(murmur2_hashes(pa.array([data], pa.binary()))[0])


@arrow_udf(IntegerType())
def _partition_udf(keys: pa.Array, n: pa.Array) -> pa.Array:
    target = (murmur2_hashes(keys) & 0x7FFFFFFF) % n.to_numpy(zero_copy_only=False)
    return pa.array(target.astype(np.int32), mask=keys.is_null().to_numpy(zero_copy_only=False))


def murmur2_partition(key: Column, n: Column) -> Column:
    """``(murmur2(key) & 0x7fffffff) % n`` per row, computed in Arrow batches."""
    return _partition_udf(key, n)
