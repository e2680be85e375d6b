"""Keyed tables maintained from an ordered change log ``(seq, op, id, name)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.joins import stored
from kiln.operators.sequences import with_neighbour
from kiln.session import read_table, run_dir
from kiln.sources.files import write_json_lines


def upsert(base: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Insert or replace by key: per key the change with the largest ``seq``
    wins over the base row. Partial ``max_by`` keeps hot keys cheap."""
    value_cols = [c for c in base.columns if c != key]
    rows = base.select(key, *value_cols, F.lit(-(2**63)).alias("seq")).unionByName(
        changes.select(key, *value_cols, "seq")
    )
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*value_cols), "seq").alias("_v"))
    return latest.select(key, "_v.*")


def replay(ops: DataFrame, key: str = "id", value_cols=("name",)) -> DataFrame:
    """Current table after applying upserts and deletes in ``seq`` order: a key
    survives when its last operation is an upsert."""
    last = ops.groupBy(key).agg(F.max_by(F.struct("op", *value_cols), "seq").alias("_v"))
    return last.where(F.col("_v.op") == "upsert").select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def history(ops: DataFrame, slice_width: int = 1_000_000) -> DataFrame:
    """Every version of every row with the span in which it was valid.

    Columns ``id, name, from_seq, valid_from, to_seq, valid_to``; the last two
    are null while a version is current. Only ``seq`` decides the order. An
    upsert of the same name changes nothing, and neither does a delete without a
    row. What an operation leaves behind depends on it alone, so each one is
    compared with the one before; ids with very many operations are sorted in
    slices of ``slice_width`` sequence numbers.
    """
    placed = with_neighbour(ops.select("id", "seq", "op", "name", "changed_at"), ["id"], "seq", ["op", "name"], "before", slice_width)
    present = F.coalesce(F.col("before.op") == "upsert", F.lit(False))
    begins = (F.col("op") == "upsert") & ~(present & F.col("name").eqNullSafe(F.col("before.name")))
    changes = stored(placed.where(begins | ((F.col("op") == "delete") & present)).drop("before"), "row-changes")
    ended = with_neighbour(changes, ["id"], "seq", ["seq", "changed_at"], "end", slice_width, following=True)
    return ended.where(F.col("op") == "upsert").select(
        "id", "name", F.col("seq").alias("from_seq"), F.col("changed_at").alias("valid_from"),
        F.col("end.seq").alias("to_seq"), F.col("end.changed_at").alias("valid_to"))


def delete_keys(base: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    return base.join(keys.select(key).distinct(), key, "left_anti")


def lookup(table: DataFrame, column: str, values) -> DataFrame:
    """Every row whose ``column`` equals one of ``values`` exactly."""
    return table.where(F.col(column).isin(*values))


def _ops(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "user_info_ops")


def upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    ops = _ops(spark, tables)
    empty = ops.select("id", "name").limit(0)
    return upsert(empty, ops.where(F.col("op") == "upsert").select("seq", "id", "name"))


def current_table_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Replays the log and writes the current table as a new snapshot."""
    out = out or run_dir(spark, "user-info")
    path = os.path.join(out, "snapshot")
    replay(_ops(spark, tables)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def history_job(spark: SparkSession, tables: str) -> DataFrame:
    return history(_ops(spark, tables))


def lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    return lookup(replay(_ops(spark, tables)), "name", ["Ada Marsh"])


def export_json_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``id`` and ``name`` of every change row as JSON lines without null
    fields, read back with an explicit schema."""
    out = out or run_dir(spark, "user-info-json")
    path = os.path.join(out, "json")
    write_json_lines(_ops(spark, tables).select("id", "name"), path)
    return spark.read.schema("id bigint, name string").json(path)


UPSERT_SQL = """
SELECT id, name FROM (
  SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM user_info_ops WHERE op = 'upsert'
) WHERE rn = 1
"""
CURRENT_TABLE_SQL = """
SELECT id, name FROM (
  SELECT id, name, op, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM user_info_ops
) WHERE rn = 1 AND op = 'upsert'
"""
HISTORY_SQL = """
WITH o AS (
  SELECT *, lag(op) OVER w IS NOT DISTINCT FROM 'upsert' AS present, lag(name) OVER w AS last_name
  FROM user_info_ops WINDOW w AS (PARTITION BY id ORDER BY seq)
), c AS (
  SELECT * FROM o WHERE (op = 'upsert' AND NOT (present AND name IS NOT DISTINCT FROM last_name)) OR (op = 'delete' AND present)
), e AS (
  SELECT *, lead(seq) OVER w AS to_seq, lead(changed_at) OVER w AS valid_to FROM c WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT id, name, seq AS from_seq, changed_at::TIMESTAMP AS valid_from, to_seq, valid_to::TIMESTAMP AS valid_to FROM e WHERE op = 'upsert'
"""
LOOKUP_SQL = f"SELECT id, name FROM ({CURRENT_TABLE_SQL}) WHERE name = 'Ada Marsh'"
EXPORT_JSON_SQL = "SELECT id, name FROM user_info_ops"
