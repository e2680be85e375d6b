"""Per-group top-k.

``row_number`` with a ``<= n`` filter lets Spark plan a ``WindowGroupLimit``
before and after the shuffle, so every task forwards at most ``n`` rows per
group instead of the whole group; there is no global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import shared_dir


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each ``by`` group in ``order``.

    ``order`` must end in a unique key of the group so that ties are broken
    deterministically and ranks never repeat. With ``rank_col`` the 1-based
    position is kept as an int column.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in a total ``order``, without moving all
    rows to one task.

    Rows are range-partitioned and sorted within partitions; the position
    inside a partition comes from ``monotonically_increasing_id`` (its low 33
    bits count rows in partition order) and each partition's offset from a
    running sum over the per-partition counts, a table with one row per
    partition. The sorted rows are checkpointed first so both uses see the same
    partitioning even if a task is retried.
    """
    shared_dir(df.sparkSession)  # the checkpoint goes to the cluster's shared folder
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_pid", F.shiftright("_id", 33)).withColumn(
        "_pos", F.col("_id").bitwiseAND((1 << 33) - 1)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop(
        "_id", "_pid", "_pos", "_offset"
    )
