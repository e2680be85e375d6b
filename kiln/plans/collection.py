"""Collects rotated log files: their lines go to a store, the originals to hourly backups.

A cycle can stop at any step and be run again. Lines are stored first, each file
as a partition of its own, so storing a file again replaces it. Only then does
the original move, and only what has moved counts as collected.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.folders import Folders

ROTATED = "access.log."
KEEP_HOURS = 24
STORE_SCHEMA = "line_no bigint, line string, day string, hour string, log_file string"
_STATES = "log_file string, state string, day string, backup_folder string, stored_lines bigint"


def log_files(folders: Folders, root: str) -> dict[str, datetime]:
    """The log files under ``root`` (``server=S/file=F``) with the latest change of their parts."""
    found: dict[str, datetime] = {}
    for part, changed in folders.matching(os.path.join(root, "server=*", "file=*", "part-*")):
        folder = os.path.dirname(part)
        found[folder] = max(changed, found.get(folder, changed))
    return found


def name_of(folder: str) -> tuple[str, str]:
    server, file = folder.rstrip("/").split("/")[-2:]
    return server.removeprefix("server="), file.removeprefix("file=")


def store_lines(spark: SparkSession, files: dict[str, datetime], root: str, store: str) -> None:
    """Stores the lines of these rotated files by the UTC day and hour of their last change, in one job.

    Each file (``server/file``) gets a single folder below its hour, because
    making folders takes most of the time.
    """
    stamps = [(*name_of(folder), f"{at:%Y-%m-%d}", f"{at:%H}") for folder, at in files.items()]
    stamped = spark.createDataFrame(stamps, "server string, file string, day string, hour string")
    lines = spark.read.schema("line_no bigint, line string, server string, file string").parquet(root)
    lines = lines.where(F.col("file").startswith(ROTATED))  # the live file is never opened
    # One row for each file; its lines stay together.
    rows = lines.join(F.broadcast(stamped), ["server", "file"]).select("line_no", "line", "day", "hour", F.concat_ws("/", "server", "file").alias("log_file"))
    rows.hint("rebalance", "log_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "hour", "log_file").parquet(store)


def collect(spark: SparkSession, root: str, out: str) -> list[str]:
    """Stores every rotated file under ``root`` and moves it to the backup folder of its hour.

    The live file stays where it is. Returns the backup folders that this run made.
    """
    folders = Folders(spark)
    rotated = {folder: at for folder, at in log_files(folders, root).items() if name_of(folder)[1].startswith(ROTATED)}
    if not rotated:
        return []
    before = {path for path, _ in folders.matching(os.path.join(out, "backups", "*"))}
    store_lines(spark, rotated, root, os.path.join(out, "lines"))
    backups = {folder: os.path.join(out, "backups", f"{at:%Y-%m-%d-%H}", *folder.rstrip("/").split("/")[-2:]) for folder, at in rotated.items()}
    folders.move_all(backups.items())
    return [path for path, _ in folders.matching(os.path.join(out, "backups", "*")) if path not in before]


def expired(spark: SparkSession, out: str, as_of: datetime, keep_hours: int = KEEP_HOURS) -> list[str]:
    """Backup folders whose hour began more than ``keep_hours`` before ``as_of``."""
    oldest = f"{as_of.astimezone(timezone.utc) - timedelta(hours=keep_hours):%Y-%m-%d-%H%M%S}"
    return [path for path, _ in Folders(spark).matching(os.path.join(out, "backups", "*")) if os.path.basename(path) + "0000" < oldest]


def file_states(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Where every log file is now: ``live``, ``backup`` or ``deleted``, with its stored lines."""
    folders = Folders(spark)
    live = [("/".join(name_of(folder)), "live", None, None, 0) for folder in log_files(folders, root)]
    states = spark.createDataFrame(live, _STATES)
    if not any(folders.matching(os.path.join(out, "lines", "day=*"))):
        return states
    kept = [(os.path.basename(path),) for path, _ in folders.matching(os.path.join(out, "backups", "*"))]
    stored = spark.read.schema(STORE_SCHEMA).parquet(os.path.join(out, "lines")).groupBy("day", "hour", "log_file").agg(F.count(F.lit(1)).alias("stored_lines"))
    stored = stored.withColumn("backup_folder", F.concat_ws("-", "day", "hour"))
    kept = spark.createDataFrame(kept, "backup_folder string").withColumn("held", F.lit(True))
    placed = stored.join(F.broadcast(kept), "backup_folder", "left")  # one row for each hour that is kept
    return states.unionByName(placed.select(
        "log_file", F.when(F.col("held"), F.lit("backup")).otherwise(F.lit("deleted")).alias("state"),
        "day", "backup_folder", "stored_lines"))


def collection_cycle(spark: SparkSession, root: str, out: str, as_of: datetime, keep_hours: int = KEEP_HOURS) -> DataFrame:
    """One whole cycle: collect the rotated files, then delete backups past their time.

    Deletes only folders that this run made itself. Older ones that an earlier
    run left behind are listed by :func:`expired`, for whoever owns them to
    delete. Stored lines are never deleted.
    """
    made = collect(spark, root, out)
    for path in set(expired(spark, out, as_of, keep_hours)).intersection(made):
        Folders(spark).delete(path)
    return file_states(spark, root, out)


COLLECTION_CYCLE_SQL = """
WITH f AS (SELECT log_file, max(file_mtime)::TIMESTAMP AS changed, count(*) AS n, split_part(log_file, '/', -1) LIKE 'access.log.%' AS rotated FROM access_log GROUP BY log_file)
SELECT log_file,
  CASE WHEN NOT rotated THEN 'live' WHEN date_trunc('hour', changed) < TIMESTAMP '2024-03-07 00:00:00' THEN 'deleted' ELSE 'backup' END AS state,
  CASE WHEN rotated THEN strftime(changed, '%Y-%m-%d') END AS day, CASE WHEN rotated THEN strftime(changed, '%Y-%m-%d-%H') END AS backup_folder,
  CASE WHEN rotated THEN n ELSE 0 END AS stored_lines
FROM f
"""
