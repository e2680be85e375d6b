"""Sparse wide-column tables held as one row per cell.

A table is a DataFrame ``(row_key, family, qualifier, value)``; a change batch
adds ``seq`` (order of application), ``request_id`` and ``op``. Reads are
filters that Parquet can push down; changes are joins and aggregations that
return the next snapshot, so no per-request store is needed.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kiln.operators.joins import maybe_broadcast, stored
from kiln.operators.rejects import stored_apart, told_apart
from kiln.operators.sequences import running_total
from kiln.session import read_table, run_dir

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL + ["value"]
# Counter column whose puts add to the stored number, and the column that
# deletes may not touch directly.
COUNTER = ("cf", "countCol")
PROTECTED = ("cf", "unDeleteCol")
BASE_SEQ = -(2**63)
INTEGER_TEXT = r"^-?[0-9]+\z"
LIMB = 18  # decimal digits that a counter is added up by
EXACT = "decimal(38,0)"


def _is(family: str, qualifier: str) -> Column:
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


# ---------------------------------------------------------------- reads


def scan(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in byte order; equal bounds read
    that one row and missing bounds are open."""
    if start is not None and stop is not None and start == stop:
        return cells.where(F.col("row_key") == start)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return cells.where(cond)


def row_filter(cells: DataFrame, op: str, key: str) -> DataFrame:
    """Compare the row key with a constant (``=``, ``!=``, ``<``, ``<=``, ``>``, ``>=``)."""
    ops = {
        "=": lambda c: c == key, "!=": lambda c: c != key, "<": lambda c: c < key,
        "<=": lambda c: c <= key, ">": lambda c: c > key, ">=": lambda c: c >= key,
    }
    return cells.where(ops[op](F.col("row_key")))


def row_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    return cells.where(F.col("row_key").startswith(prefix))


def column_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    return cells.where(F.col("qualifier").startswith(prefix))


def keys_only(cells: DataFrame) -> DataFrame:
    """Cell addresses with the value replaced by its UTF-8 byte length."""
    return cells.select(*CELL, F.octet_length("value").cast("int").alias("value_length"))


def filter_list(cells: DataFrame, predicates: Sequence[Column], mode: str = "all") -> DataFrame:
    """Combine predicates as all-of (``"all"``) or any-of (``"any"``)."""
    cond = predicates[0]
    for p in predicates[1:]:
        cond = (cond & p) if mode == "all" else (cond | p)
    return cells.where(cond)


def get_rows(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All cells of the given row keys; a missing key gives nothing."""
    return cells.where(F.col("row_key").isin(*keys))


def to_rows(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per row key with the named ``family:qualifier`` values, null when
    absent. One aggregation with map-side combining, no pivot pass."""
    aggs = []
    for name in columns:
        family, qualifier = name.split(":", 1)
        aggs.append(F.max(F.when(_is(family, qualifier), F.col("value"))).alias(f"{family}_{qualifier}"))
    return cells.groupBy("row_key").agg(*aggs)


def row_count(spark: SparkSession, cells: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Distinct row keys per key range cut at ``splits``; empty ranges count 0.

    Each task counts distinct keys per range locally before the shuffle; the
    range list itself comes from the arguments.
    """
    bounds = [""] + sorted(splits)
    ends = list(bounds[1:]) + [None]
    range_start = F.lit("")
    for b in sorted(splits):
        range_start = F.when(F.col("row_key") >= b, F.lit(b)).otherwise(range_start)
    counted = (
        cells.select(range_start.alias("range_start"), "row_key")
        .groupBy("range_start")
        .agg(F.count_distinct("row_key").alias("rows"))
    )
    schema = StructType([StructField("range_start", StringType()), StructField("range_end", StringType())])
    ranges = spark.createDataFrame(list(zip(bounds, ends)), schema)
    return ranges.join(F.broadcast(counted), "range_start", "left").select(
        "range_start", "range_end", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def bulk_regions(cells: DataFrame, most: int = 16) -> DataFrame:
    """Cuts the table into at most ``most`` regions of neighbouring row keys of near-equal size.

    Columns ``region, first_key, last_key, rows, cells, bytes``. Rows stay whole,
    so a region is larger than its share by one row at most.
    """
    size = reduce(lambda a, b: a + b, [F.coalesce(F.octet_length(c), F.lit(0)) for c in CELL_COLUMNS]).cast("long")
    rows = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"), F.sum(size).alias("bytes"))
    placed = running_total(rows, "row_key", "bytes", "before")
    whole = placed.agg(F.sum("bytes")).first()[0] or 1
    # Decimals: the product passes 64 bits in a very large table.
    part = F.floor(F.col("before").cast(EXACT) * most / F.lit(whole).cast(EXACT)).cast("int")
    regions = placed.groupBy(part.alias("part")).agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"), F.count(F.lit(1)).alias("rows"), F.sum("cells").alias("cells"), F.sum("bytes").alias("bytes"))
    # A handful of rows from here on.
    return regions.withColumn("region", F.row_number().over(Window.orderBy("part"))).select("region", "first_key", "last_key", "rows", "cells", "bytes")


def write_regions(cells: DataFrame, regions: DataFrame, path: str) -> None:
    """Writes each region's cells to a folder of its own, sorted by address, in as many files as its size asks for."""
    region = F.lit(None).cast("int")
    for row in regions.orderBy("region").collect():
        region = F.when(F.col("row_key") >= row.first_key, F.lit(row.region)).otherwise(region)
    ordered = cells.withColumn("region", region).repartitionByRange("region", *CELL).sortWithinPartitions("region", *CELL)
    ordered.write.partitionBy("region").parquet(path)


# ---------------------------------------------------------------- changes


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove whole rows whose key is in ``keys.row_key``."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def delete_columns(cells: DataFrame, addresses: DataFrame) -> DataFrame:
    """Remove single cells by address."""
    return cells.join(addresses.select(*CELL).distinct(), CELL, "left_anti")


def drop_family(cells: DataFrame, family: str) -> DataFrame:
    return cells.where(F.col("family") != family)


def upsert(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts; per cell the put with the largest ``seq`` wins over the
    stored value."""
    base = cells.select(*CELL, "value", F.lit(BASE_SEQ).alias("seq"))
    changes = puts.select(*CELL, "value", "seq")
    latest = base.unionByName(changes).groupBy(*CELL).agg(F.max_by("value", "seq").alias("value"))
    return latest.select(*CELL_COLUMNS)


def _limbs(value: Column) -> Column:
    """The signed base-10**18 digits of an integer text, lowest first; their sums add up numbers of any length."""
    digits = F.replace(value, F.lit("-"), F.lit(""))
    size = F.length(digits)
    sign = F.when(value.startswith("-"), -1).otherwise(1)

    def limb(i: Column) -> Column:
        end = size - i * LIMB
        return F.substring(digits, F.greatest(end - LIMB, F.lit(0)) + 1, F.least(end, F.lit(LIMB))).cast(EXACT) * sign

    return F.transform(F.sequence(F.lit(0), F.floor((size - 1) / LIMB).cast("int")), lambda i: limb(i).cast(EXACT))


def _total(limbs: Column) -> Column:
    """The integer text of summed limbs, which may be of mixed sign and too large for their place."""
    base = F.lit(10**LIMB).cast(EXACT)
    start = F.struct(F.lit(0).cast(EXACT).alias("carry"), F.lit("").alias("text"))

    def carried(values: Column) -> Column:
        def step(done: Column, value: Column) -> Column:
            here = (value + done["carry"]).cast(EXACT)
            digit = F.pmod(here, base).cast(EXACT)
            return F.struct(((here - digit) / base).cast(EXACT).alias("carry"), F.concat(F.lpad(digit.cast("string"), LIMB, "0"), done["text"]).alias("text"))

        return F.aggregate(values, start, step)

    def plain(sum_: Column) -> Column:
        return F.regexp_replace(F.concat(sum_["carry"].cast("string"), sum_["text"]), "^0+(?=[0-9])", "")

    negated = carried(F.transform(limbs, lambda v: (-v).cast(EXACT)))
    return F.when(carried(limbs)["carry"] < 0, F.concat(F.lit("-"), plain(negated))).otherwise(plain(carried(limbs)))


def _settle(events: DataFrame, counter: tuple[str, str]) -> DataFrame:
    """The cells after ``events`` (stored values and puts with their ``seq``).

    The last put gives a plain value. A counter adds its increments to the
    stored number exactly, whatever their length; one without a put keeps its
    stored text. Only counters take the way over their digits.
    """
    plain = events.where(~_is(*counter)).groupBy(*CELL).agg(F.max_by("value", "seq").alias("value"))
    return plain.union(_counters(events.where(_is(*counter))))


def _counters(events: DataFrame) -> DataFrame:
    """The counter cells after ``events``."""
    numeric = F.coalesce(F.col("value").rlike(INTEGER_TEXT), F.lit(False))
    limbs = F.when(numeric, _limbs(F.col("value"))).otherwise(F.array(F.lit(0).cast(EXACT)))
    places = events.select(*CELL, "value", "seq", F.posexplode(limbs).alias("place", "limb")).groupBy(*CELL, "place")
    places = places.agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"), F.sum("limb").cast(EXACT).alias("limb"))
    cells = places.groupBy(*CELL).agg(
        F.max_by("value", "seq").alias("_last"),
        F.max("seq").alias("_seq"),
        F.array_sort(F.collect_list(F.struct("place", "limb"))).alias("_limbs"),
    )
    total = _total(F.transform("_limbs", lambda x: x["limb"]))
    return cells.select(*CELL, F.when(F.col("_seq") != BASE_SEQ, total).otherwise(F.col("_last")).alias("value"))


def checked_puts(puts: DataFrame, counter=COUNTER) -> DataFrame:
    """Puts with a ``reject_reason`` where a counter put is not an integer."""
    numeric = F.coalesce(F.col("value").rlike(INTEGER_TEXT), F.lit(False))
    return puts.withColumn("reject_reason", F.when(_is(*counter) & ~numeric, F.lit("counter increment is not an integer")))


def add_up(cells: DataFrame, puts: DataFrame, counter=COUNTER) -> DataFrame:
    """The snapshot after good puts; the counter column adds to its stored
    number. Numbers of any length add up exactly."""
    base = cells.select(*CELL, "value", F.lit(BASE_SEQ).alias("seq"))
    return _settle(base.unionByName(puts.select(*CELL, "value", "seq")), counter)


def accumulate(cells: DataFrame, puts: DataFrame, counter=COUNTER) -> tuple[DataFrame, DataFrame]:
    """``(snapshot, rejects)`` of puts that add to the counter column."""
    good, rejects = told_apart(checked_puts(puts, counter))
    return add_up(cells, good, counter), rejects


def _deletes(mutations: DataFrame) -> DataFrame:
    return mutations.where(F.col("op").isin("delete_cell", "delete_family", "delete_row"))


def refused_requests(mutations: DataFrame, protected=PROTECTED) -> DataFrame:
    """Request ids holding a direct delete of the protected column."""
    hits = _deletes(mutations).where((F.col("op") == "delete_cell") & _is(*protected))
    return hits.select("request_id").distinct().withColumn(
        "reject_reason", F.lit(f"deletes protected column {protected[0]}:{protected[1]}")
    )


def checked_deletes(mutations: DataFrame, protected=PROTECTED) -> DataFrame:
    """Deletes with a ``reject_reason`` where their request is refused."""
    return _deletes(mutations).join(refused_requests(mutations, protected), "request_id", "left")


def covered_by(deletes: DataFrame, protected=PROTECTED, counter=COUNTER) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(cells, families, rows)`` removed by accepted deletes, each with the
    ``seq`` of the delete. Deleting the counter also deletes the protected
    column of the same row."""
    cell_del = deletes.where(F.col("op") == "delete_cell").select(*CELL, "seq")
    cascade = cell_del.where(_is(*counter)).select(
        "row_key", F.lit(protected[0]).alias("family"), F.lit(protected[1]).alias("qualifier"), "seq"
    )
    families = deletes.where(F.col("op") == "delete_family").select("row_key", "family", "seq")
    rows = deletes.where(F.col("op") == "delete_row").select("row_key", "seq")
    return cell_del.unionByName(cascade), families, rows


def guarded_delete(cells: DataFrame, mutations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply delete requests under the protection rules; returns
    ``(snapshot, refused requests)``."""
    return take_away(cells, told_apart(checked_deletes(mutations))[0]), refused_requests(mutations)


def take_away(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """The cells that no accepted delete covers.

    Each list of what goes is sent to the tasks whole while it is small, so that
    the cells of a busy row stay where they are.
    """
    for gone, keys in zip(covered_by(deletes), (CELL, ["row_key", "family"], ["row_key"])):
        cells = cells.join(maybe_broadcast(gone.select(*keys).distinct()), keys, "left_anti")
    return cells


def apply_mutations(cells: DataFrame, mutations: DataFrame, counter=COUNTER) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay a whole change log in ``seq`` order; returns
    ``(snapshot, refused requests, rejected puts)``.

    Rather than stepping through the log, each cell finds the last accepted
    delete that covers it (of the cell, its family in the row, or the row) and
    keeps only the events after it: the stored value counts only when no delete
    covers the cell, the newest later put gives a plain value, and the counter
    sums its numeric increments after that delete (so it restarts from 0).

    The deletes are checked once and stored. While they are few they go to every
    task, and the cells of a busy row stay where they are.
    """
    deletes = stored(checked_deletes(mutations).select("request_id", "op", *CELL, "seq", "reject_reason"), "checked-deletes")
    accepted, refused = told_apart(deletes)
    cell_del, families, rows = covered_by(accepted)
    puts = mutations.where(F.col("op") == "put")
    is_counter = _is(*counter)
    numeric = F.coalesce(F.col("value").rlike(INTEGER_TEXT), F.lit(False))
    rejected = puts.where(is_counter & ~numeric).withColumn("reject_reason", F.lit("counter increment is not an integer"))
    events = cells.select(*CELL, "value", F.lit(BASE_SEQ).alias("seq")).unionByName(
        puts.where(~is_counter | numeric).select(*CELL, "value", "seq")
    )
    last_cell = cell_del.groupBy(*CELL).agg(F.max("seq").alias("_dc"))
    last_family = families.groupBy("row_key", "family").agg(F.max("seq").alias("_df"))
    last_row = rows.groupBy("row_key").agg(F.max("seq").alias("_dr"))
    covered = (
        events.join(maybe_broadcast(last_cell), CELL, "left")
        .join(maybe_broadcast(last_family), ["row_key", "family"], "left")
        .join(maybe_broadcast(last_row), "row_key", "left")
        .withColumn("_d", F.greatest("_dc", "_df", "_dr"))
        .where(F.col("_d").isNull() | (F.col("seq") > F.col("_d")))
    )
    return _settle(covered, counter), refused.select("request_id", "reject_reason").distinct(), rejected


# ---------------------------------------------------------------- jobs over a data folder


def _cells(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "table_cells").select(*CELL_COLUMNS)


def _mutations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cell_mutations")


def scan_job(spark, tables):
    return scan(_cells(spark, tables), "row0000000010", "row0000000020")


def row_filter_job(spark, tables):
    return row_filter(_cells(spark, tables), "=", "row-hot-1")


def row_prefix_job(spark, tables):
    return row_prefix(_cells(spark, tables), "row-hot-")


def keys_only_job(spark, tables):
    return keys_only(_cells(spark, tables))


def column_prefix_job(spark, tables):
    return column_prefix(_cells(spark, tables), "nam")


def filter_list_job(spark, tables):
    preds = [F.col("row_key").startswith("row-hot-"), F.col("qualifier").startswith("cou")]
    return filter_list(_cells(spark, tables), preds, "any")


def bulk_load_job(spark, tables, out: str | None = None):
    """Writes the sorted regions of the table and returns their figures."""
    out = out or run_dir(spark, "bulk-load")
    table = _cells(spark, tables)
    regions = stored(bulk_regions(table), "bulk-regions")
    write_regions(table, regions, os.path.join(out, "regions"))
    return regions


def get_job(spark, tables):
    return get_rows(_cells(spark, tables), ["row-hot-0", "row-hot-3", "row0000000007", "row-missing"])


def to_rows_job(spark, tables):
    return to_rows(_cells(spark, tables), ["fileInfo:name", "fileInfo:size", "saveInfo:creator"])


def row_count_job(spark, tables):
    return row_count(spark, _cells(spark, tables), ["row10", "row50"])


def delete_rows_job(spark, tables):
    keys = _mutations(spark, tables).where(F.col("op") == "delete_row")
    return delete_rows(_cells(spark, tables), keys)


def delete_columns_job(spark, tables):
    addresses = _mutations(spark, tables).where(F.col("op") == "delete_cell")
    return delete_columns(_cells(spark, tables), addresses)


def drop_family_job(spark, tables):
    return drop_family(_cells(spark, tables), "saveInfo")


def upsert_job(spark, tables):
    puts = _mutations(spark, tables).where(F.col("op") == "put")
    return upsert(_cells(spark, tables), puts)


def accumulate_job(spark, tables, out: str | None = None):
    out = out or run_dir(spark, "cells-accumulate")
    puts = _mutations(spark, tables).where(F.col("op") == "put").select(*CELL, "value", "seq")
    good, _ = stored_apart(checked_puts(puts), os.path.join(out, "puts"))
    return add_up(_cells(spark, tables), good)


def guarded_delete_job(spark, tables, out: str | None = None):
    out = out or run_dir(spark, "cells-guarded-delete")
    deletes = checked_deletes(_mutations(spark, tables)).select("request_id", "op", *CELL, "seq", "reject_reason")
    accepted, _ = stored_apart(deletes, os.path.join(out, "deletes"))
    return take_away(_cells(spark, tables), accepted)


def apply_mutations_job(spark, tables, out: str | None = None):
    """Final snapshot written to a new folder and read back, with refused
    requests and rejected puts stored beside it."""
    out = out or run_dir(spark, "cells-apply")
    snapshot, refused, rejected = apply_mutations(_cells(spark, tables), _mutations(spark, tables))
    snapshot.write.mode("errorifexists").parquet(os.path.join(out, "snapshot"))
    refused.write.mode("overwrite").parquet(os.path.join(out, "refused"))
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected_puts"))
    return spark.read.parquet(os.path.join(out, "snapshot"))


_C = "SELECT row_key, family, qualifier, value FROM table_cells"
SCAN_SQL = f"{_C} WHERE row_key >= 'row0000000010' AND row_key < 'row0000000020'"
ROW_FILTER_SQL = f"{_C} WHERE row_key = 'row-hot-1'"
ROW_PREFIX_SQL = f"{_C} WHERE starts_with(row_key, 'row-hot-')"
KEYS_ONLY_SQL = "SELECT row_key, family, qualifier, CAST(octet_length(encode(value)) AS INTEGER) AS value_length FROM table_cells"
COLUMN_PREFIX_SQL = f"{_C} WHERE starts_with(qualifier, 'nam')"
FILTER_LIST_SQL = f"{_C} WHERE starts_with(row_key, 'row-hot-') OR starts_with(qualifier, 'cou')"
GET_SQL = f"{_C} WHERE row_key IN ('row-hot-0', 'row-hot-3', 'row0000000007', 'row-missing')"
TO_ROWS_SQL = """
SELECT row_key,
  max(CASE WHEN family = 'fileInfo' AND qualifier = 'name' THEN value END) AS fileInfo_name,
  max(CASE WHEN family = 'fileInfo' AND qualifier = 'size' THEN value END) AS fileInfo_size,
  max(CASE WHEN family = 'saveInfo' AND qualifier = 'creator' THEN value END) AS saveInfo_creator
FROM table_cells GROUP BY row_key
"""
ROW_COUNT_SQL = """
WITH r(range_start, range_end) AS (VALUES ('', 'row10'), ('row10', 'row50'), ('row50', NULL))
SELECT r.range_start, r.range_end,
  (SELECT count(DISTINCT row_key) FROM table_cells c
   WHERE c.row_key >= r.range_start AND (r.range_end IS NULL OR c.row_key < r.range_end)) AS rows
FROM r
"""
DELETE_ROWS_SQL = f"{_C} WHERE row_key NOT IN (SELECT row_key FROM cell_mutations WHERE op = 'delete_row')"
DELETE_COLUMNS_SQL = f"""{_C} t WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete_cell'
  AND m.row_key = t.row_key AND m.family = t.family AND m.qualifier = t.qualifier)"""
DROP_FAMILY_SQL = f"{_C} WHERE family <> 'saveInfo'"
UPSERT_SQL = """
WITH e AS (
  SELECT row_key, family, qualifier, value, -9223372036854775808 AS seq FROM table_cells
  UNION ALL SELECT row_key, family, qualifier, value, seq FROM cell_mutations WHERE op = 'put'
)
SELECT row_key, family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn FROM e
) WHERE rn = 1
"""
