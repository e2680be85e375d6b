"""Join operators with an explicit, checked choice of strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import run_dir

# Copies of a table that is too large to send to every task; rows with one busy
# key meet them in as many tasks.
COPIES = 16
# Largest estimated size of a side shipped whole to every task. Plan estimates
# of file scans count compressed bytes, so the limit leaves room for expansion.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``, without running a job. Filters and
    aggregates without column statistics keep their input's size, so this is an
    upper bound of the plan's output relative to its sources."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is below
    ``max_bytes``. Anything larger is left to the planner: a shuffle join, which
    AQE still turns into a broadcast once the measured shuffle output is small,
    and whose skewed partitions AQE splits."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back. Its size is then the
    measured one, which :func:`maybe_broadcast` can rely on, where a plan with a
    filter or a grouping counts as large as its sources."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_dealt(facts: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join of facts with a table of unique keys, where few keys may hold most facts.

    The table is sent to every task while it is small; if its plan does not tell,
    it is stored and measured. A larger one goes out in ``COPIES`` copies, and
    facts of one key meet them in as many tasks.
    """
    if estimated_bytes(table) > BROADCAST_MAX_BYTES:
        table = stored(table, "join-table")
    if estimated_bytes(table) <= BROADCAST_MAX_BYTES:
        return facts.join(F.broadcast(table), on, "left")
    copies = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return facts.withColumn("_copy", F.spark_partition_id() % COPIES).join(copies, [*on, "_copy"], "left").drop("_copy")


def join_busy(facts: DataFrame, table: DataFrame, key: str, rows: str) -> DataFrame:
    """Inner join of facts with a table of unique keys about as large as they are.

    ``rows`` names the table's column with the number of facts for each key. Keys
    that hold over a thousandth of all facts are fewer than a thousand; they go
    to every task. So no task of the shuffle join for the others gets more of
    one key than that.
    """
    total = table.agg(F.sum(rows)).first()[0] or 0
    is_busy = F.col(rows) * 1000 > total
    values = [c for c in table.columns if c not in (key, rows)]
    usual = facts.join(F.broadcast(table.where(is_busy).select(key)), key, "left_anti")
    parts = facts.join(F.broadcast(table.where(is_busy)), key), usual.join(table.where(~is_busy), key)
    return parts[0].select(*facts.columns, *values).union(parts[1].select(*facts.columns, *values))


def left_join(left: DataFrame, right: DataFrame, on, how: str = "left") -> DataFrame:
    """Equi-join that keeps every left row; duplicate keys multiply and misses
    keep SQL null. The planner chooses a shuffle or broadcast join by size."""
    return left.join(right, on, how)


def last_wins(dim: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the largest ``order`` value."""
    value_cols = [c for c in dim.columns if c not in key]
    picked = F.max_by(F.struct(*value_cols), F.col(order)).alias("_last")
    return dim.groupBy(*key).agg(picked).select(*key, "_last.*")


def range_lookup(
    facts: DataFrame,
    address: Column,
    ranges: DataFrame,
    value: str,
    out_col: str,
    default=None,
    bucket_bits: int = 16,
    lo: str = "lo",
    hi: str = "hi",
) -> DataFrame:
    """Left range join: attach ``value`` of the range with ``lo <= address <= hi``.

    A bare ``between`` join plans as a nested loop. Instead each range is cut
    into the ``2**bucket_bits``-aligned buckets it touches and the ranges of a
    bucket are gathered into one array, sorted by ``lo`` descending. The facts
    then join on the bucket number, an equality, and pick the first range of the
    array that holds the address. One row per bucket means the join never
    multiplies facts, even when ranges overlap (the largest ``lo`` wins). For
    ranges that do not overlap the lookup table holds at most
    ``#ranges + 2**(32 - bucket_bits)`` range entries, so broadcasting it is safe;
    its size is still checked by :func:`join_dealt`.
    """
    shift = 32 - bucket_bits
    span = ranges.where(F.col(lo) <= F.col(hi)).select(
        F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), F.col(value).alias("_v")
    )
    by_bucket = (
        span.withColumn(
            "_bucket",
            F.explode(F.sequence(F.shiftright("_lo", shift), F.shiftright("_hi", shift))),
        )
        .groupBy("_bucket")
        .agg(F.sort_array(F.collect_list(F.struct("_lo", "_hi", "_v")), asc=False).alias("_ranges"))
    )
    keyed = facts.withColumn("_addr", address).withColumn("_bucket", F.shiftright("_addr", shift))
    joined = join_dealt(keyed, by_bucket, ["_bucket"])
    hit = F.get(F.filter("_ranges", lambda r: (r["_lo"] <= F.col("_addr")) & (F.col("_addr") <= r["_hi"])), 0)["_v"]
    found = hit if default is None else F.coalesce(hit, F.lit(default))
    return joined.withColumn(out_col, found).drop("_bucket", "_ranges", "_addr")
