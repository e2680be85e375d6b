"""Ordered look-ups along a key whose rows may be very many: neighbours and as-of values.

A window over such a key sorts all of its rows in one task. Here the order is cut
into slices first. The rows of a slice are handled by themselves, and only one
row for each slice takes part in what connects the slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import maybe_broadcast, stored


def with_neighbour(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str], out: str, slice_width: int, following: bool = False) -> DataFrame:
    """Adds the ``values`` of the row before (or ``following``) in ``order`` under the same key, as a struct; null at the end.

    ``order`` is a whole number, unique within a key. ``slice_width`` is how much
    of it one task sorts for one key.
    """
    cut = F.floor(F.col(order) / slice_width)
    sliced = df.withColumn("_slice", cut)
    held = F.struct(*values)
    turned = F.col(order).desc() if following else F.col(order).asc()
    near = F.lag(held).over(Window.partitionBy(*by, "_slice").orderBy(turned))
    # The row of each slice that its neighbour slice looks back to.
    nearest = F.min_by(held, order) if following else F.max_by(held, order)
    slices = df.groupBy(*by, cut.alias("_slice")).agg(nearest.alias("_edge"))
    across = Window.partitionBy(*by).orderBy(F.col("_slice").desc() if following else F.col("_slice").asc())
    slices = slices.select(*by, "_slice", F.lag("_edge").over(across).alias("_far"))
    joined = sliced.withColumn(out, near).join(slices, [*by, "_slice"])
    return joined.withColumn(out, F.coalesce(out, "_far")).drop("_slice", "_far")


def running_total(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """``df``, sorted by the unique ``order``, with the sum of ``value`` over all rows before each one.

    Rows are stored in ranges of the order. Tasks add up their own range, and
    one sum for each range passes between them.
    """
    ranged = df.repartitionByRange(order).sortWithinPartitions(order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    sums = sums.select("_range", (F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(order)) - F.col(value)
    return ranged.join(F.broadcast(sums), "_range").withColumn(out, F.col("_before") + within).drop("_range", "_before")


def highest_so_far(events: DataFrame, moments: DataFrame, by: Sequence[str], time: str, value: str, out: str, slice_seconds: int = 3600) -> DataFrame:
    """The distinct ``by`` and ``time`` of ``moments`` with the highest ``value`` of all events up to then; null without any.

    Every event is put to the next moment of its key within its slice of time,
    or to the slice's end, and only the highest value of each is kept, partially
    before the shuffle. The running maximum then goes over moments and slices,
    not over events.
    """
    width = slice_seconds * 1_000_000
    at = F.unix_micros(time)
    asked = moments.select(*by, at.alias("_at")).distinct()
    asked = stored(asked, "moments")
    of_slice = asked.groupBy(*by, F.floor(F.col("_at") / width).alias("_slice")).agg(F.sort_array(F.collect_list("_at")).alias("_moments"))
    dated = events.select(*by, F.col(value).alias("_value"), at.alias("_time")).withColumn("_slice", F.floor(F.col("_time") / width))
    met = dated.join(maybe_broadcast(stored(of_slice, "moments-by-slice")), [*by, "_slice"], "left")
    following = F.get(F.filter("_moments", lambda m: m >= F.col("_time")), 0)
    highest = met.groupBy(*by, F.coalesce(following, (F.col("_slice") + 1) * width).alias("_at")).agg(F.max("_value").alias("_value"))
    line = highest.withColumn("_asked", F.lit(False)).unionByName(asked.select(*by, "_at", F.lit(None).cast(highest.schema["_value"].dataType).alias("_value"), F.lit(True).alias("_asked")))
    # A range up to the current row takes in everything at the same moment.
    so_far = Window.partitionBy(*by).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return line.withColumn(out, F.max("_value").over(so_far)).where("_asked").select(*by, F.timestamp_micros("_at").alias(time), out)
