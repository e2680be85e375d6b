"""Message-log analytics over the broker record shape
``(topic, partition, offset, timestamp, key, value, headers)``.

The same functions run on a batch read of stored records or on Spark's Kafka
source. Clock-dependent jobs take the clock as an ``as_of`` argument.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.binary import be_bytes_to_long
from kiln.functions.hashing import murmur2_partition
from kiln.functions.text import words
from kiln.operators.joins import maybe_broadcast, stored
from kiln.operators.ranking import global_rank
from kiln.operators.sequences import highest_so_far
from kiln.session import read_table, run_dir

TP = ["topic", "partition"]
# Clock used by the retention jobs over the stored log.
AS_OF = datetime(2024, 3, 8, tzinfo=timezone.utc)


def _instant(ts: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def select_messages(
    log: DataFrame,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    partitions: Sequence[tuple[str, int]] | None = None,
) -> DataFrame:
    """Records of a topic list, a whole-name topic regex, or explicit partitions."""
    cond = F.lit(False)
    if topics:
        cond = cond | F.col("topic").isin(*topics)
    if pattern:
        cond = cond | F.col("topic").rlike(f"^(?:{pattern})$")
    for topic, part in partitions or []:
        cond = cond | ((F.col("topic") == topic) & (F.col("partition") == part))
    return log.where(cond)


def offset_range(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records with ``from_offset <= offset < until_offset`` of their partition.

    The range table has one row per partition. It is stored first, so that its
    measured size decides on the broadcast and the log is not shuffled.
    """
    r = maybe_broadcast(stored(ranges.select(*TP, "from_offset", "until_offset"), "offset-ranges"))
    joined = log.join(r, TP)
    return joined.where((F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))).drop(
        "from_offset", "until_offset"
    )


def offset_bounds(log: DataFrame) -> DataFrame:
    """First offset and next offset (last + 1) of every partition with records."""
    return log.groupBy(*TP).agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per group and partition, the offset of the latest commit (largest
    ``committed_at``, ties to the larger offset)."""
    return commits.groupBy("group", *TP).agg(
        F.max_by("offset", F.struct("committed_at", "offset")).alias("position")
    )


def replay_from_commits(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Each group's records from its committed position on. Positions are one
    row per group and partition, and stored first, as in :func:`offset_range`."""
    positions = maybe_broadcast(stored(latest_commits(commits), "positions"))
    joined = log.select(*TP, "offset").join(positions, TP)
    return joined.where(F.col("offset") >= F.col("position")).select("group", *TP, "offset")


def resume_positions(log: DataFrame, members: DataFrame) -> DataFrame:
    """Last consumed offset + 1 per group and assigned partition.

    The log is reduced to one row per partition before it meets the (small)
    assignment table.
    """
    ends = log.groupBy(*TP).agg((F.max("offset") + 1).alias("position"))
    assigned = members.where(F.col("topic").isNotNull() & F.col("partition").isNotNull()).select(
        "group", *TP
    ).distinct()
    return assigned.join(ends, TP).select("group", *TP, "position")


def consumer_lag(log: DataFrame, commits: DataFrame, members: DataFrame) -> DataFrame:
    """Lag report per group and partition.

    Stable groups with a commit list every member and assigned partition (an
    idle member gets one row of nulls); then every group lists its committed
    partitions that no member row covers, with member fields ``-``. Lag is
    ``max(end - committed, 0)``; no commit means null offset and lag.
    """
    ends = log.groupBy(*TP).agg((F.max("offset") + 1).alias("log_end_offset"))
    committed = latest_commits(commits).withColumnRenamed("position", "current_offset")
    groups_with_commit = committed.select("group").distinct()
    stable = members.where(F.col("state") == "Stable").join(groups_with_commit, "group", "left_semi")
    assigned = (
        stable.join(committed, ["group", *TP], "left")
        .join(ends, TP, "left")
        .select(
            "group", *TP, "current_offset",
            F.when(F.col("topic").isNotNull(), F.coalesce("log_end_offset", F.lit(0))).alias("log_end_offset"),
            "consumer_id", "host", "client_id",
        )
    )
    covered = assigned.where(F.col("topic").isNotNull()).select("group", *TP)
    unassigned = (
        committed.join(covered, ["group", *TP], "left_anti")
        .join(ends, TP, "left")
        .select(
            "group", *TP, "current_offset", F.coalesce("log_end_offset", F.lit(0)).alias("log_end_offset"),
            F.lit("-").alias("consumer_id"), F.lit("-").alias("host"), F.lit("-").alias("client_id"),
        )
    )
    lag = F.when(
        F.col("current_offset").isNotNull() & F.col("log_end_offset").isNotNull(),
        F.greatest(F.col("log_end_offset") - F.col("current_offset"), F.lit(0)),
    )
    return assigned.unionByName(unassigned).select(
        "group", *TP, "current_offset", "log_end_offset", lag.alias("lag"), "consumer_id", "host", "client_id"
    )


def lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group was behind at every commit it made.

    An as-of join: each commit meets the end of its partition as the records
    stamped until then give it, 0 without any. Of several commits at one
    instant the largest offset counts.
    """
    made = commits.groupBy("group", *TP, "committed_at").agg(F.max("offset").alias("committed_offset"))
    ends = highest_so_far(log.withColumnRenamed("timestamp", "committed_at"), made, TP, "committed_at", "offset", "last")
    end = F.coalesce(F.col("last") + 1, F.lit(0)).alias("log_end_offset")
    placed = made.join(ends, [*TP, "committed_at"]).select("group", *TP, "committed_at", "committed_offset", end)
    return placed.withColumn("lag", F.greatest(F.col("log_end_offset") - F.col("committed_offset"), F.lit(0)))


def ttl_filter(log: DataFrame, as_of: datetime, ttl_ms: int) -> DataFrame:
    """Records strictly younger than ``ttl_ms`` at ``as_of``, in whole
    milliseconds; future ones pass. The constant bound reaches the scan."""
    as_of_ms = int(as_of.timestamp()) * 1000 + as_of.microsecond // 1000
    return log.where(F.col("timestamp") >= F.timestamp_millis(F.lit(as_of_ms - ttl_ms + 1)))


def header_ttl_seconds(headers: str = "headers", name: str = "ttl") -> Column:
    """TTL from the last header named ``name`` (any case), an 8-byte
    big-endian signed number; null when absent or of another length."""
    matching = F.filter(headers, lambda h: F.lower(h["key"]) == name.lower())
    last = F.try_element_at(matching, F.lit(-1))["value"]
    return F.when(F.octet_length(last) == 8, be_bytes_to_long(last))


def header_ttl_filter(log: DataFrame, as_of: datetime) -> DataFrame:
    """Drop records whose own TTL header says they have expired at ``as_of``."""
    ttl = header_ttl_seconds()
    age_ms = (F.unix_millis(_instant(as_of)) - F.unix_millis("timestamp")).cast("decimal(38,0)")
    expired = (ttl > 0) & (age_ms >= ttl.cast("decimal(38,0)") * 1000)
    return log.where(~F.coalesce(expired, F.lit(False)))


def prefix_value(log: DataFrame, prefix: str) -> DataFrame:
    """Prefix every value with UTF-8 bytes; a null value stays null."""
    return log.withColumn("value", F.concat(F.lit(bytearray(prefix.encode("utf-8"))), F.col("value")))


def delivery_success_rate(acks: DataFrame) -> DataFrame:
    sends = F.count(F.lit(1))
    successes = F.count_if(F.col("ok"))
    return acks.agg(sends.alias("sends"), successes.alias("successes")).select(
        "sends", "successes", F.try_divide(F.col("successes") * 100.0, F.col("sends")).alias("success_percent")
    )


def partition_by_key(log: DataFrame, n: int) -> DataFrame:
    """Target partition as the producer computes it: positive murmur2 of the
    key modulo ``n``, and the offset modulo ``n`` for a null key."""
    target = F.when(F.col("key").isNull(), F.pmod("offset", F.lit(n))).otherwise(
        murmur2_partition(F.col("key"), F.lit(n))
    )
    return log.withColumn("target", target.cast("int"))


def latest_per_key(log: DataFrame) -> DataFrame:
    """Compacted view: the last record of every key; a null value deletes it.

    ``max_by`` is computed partially in every task, so a very hot key costs
    one row per task in the shuffle.
    """
    last = log.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value"), "offset").alias("_last")
    )
    return last.where(F.col("_last.value").isNotNull()).select(
        "topic", "partition", "key", F.col("_last.offset").alias("offset"), F.col("_last.value").alias("value")
    )


def minute_start(ts: str = "timestamp") -> Column:
    """Start of the UTC minute holding ``ts``, by epoch arithmetic."""
    return F.expr(f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), 60000000))")


def message_rate(log: DataFrame) -> DataFrame:
    """Exact messages per second for every topic and minute with records."""
    return (
        log.groupBy("topic", minute_start().alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("per_second", F.col("messages") / 60.0)
    )


def word_count(texts: DataFrame, col: str = "text") -> DataFrame:
    """Case-sensitive counts of single-space tokens (trailing empties dropped,
    interior empties counted as ``''``)."""
    return texts.select(F.explode(words(col)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sentences(log: DataFrame, topic: str = "sentences") -> DataFrame:
    return log.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        F.col("value").cast("string").alias("text")
    )


# ---------------------------------------------------------------- jobs over a data folder


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "topic_records")


def select_job(spark, tables):
    return select_messages(_log(spark, tables), topics=["digits", "sentences"])


def offset_bounds_job(spark, tables):
    return offset_bounds(_log(spark, tables))


def replay_job(spark, tables):
    return replay_from_commits(_log(spark, tables), read_table(spark, tables, "group_commits"))


def resume_positions_job(spark, tables):
    return resume_positions(_log(spark, tables), read_table(spark, tables, "group_members"))


def consumer_lag_job(spark, tables):
    return consumer_lag(
        _log(spark, tables), read_table(spark, tables, "group_commits"), read_table(spark, tables, "group_members")
    )


def lag_history_job(spark, tables):
    return lag_history(_log(spark, tables), read_table(spark, tables, "group_commits"))


def ttl_job(spark, tables):
    return ttl_filter(_log(spark, tables), AS_OF, 10_000).select(*TP, "offset")


def header_ttl_job(spark, tables):
    return header_ttl_filter(_log(spark, tables), AS_OF).select(*TP, "offset")


def prefix_value_job(spark, tables):
    return prefix_value(_log(spark, tables), "prefix1-").select(*TP, "offset", "key", "value")


def delivery_success_rate_job(spark, tables):
    return delivery_success_rate(read_table(spark, tables, "send_acks"))


def partition_by_key_job(spark, tables, out: str | None = None):
    """Targets computed and the records stored by target. Spark gathers each
    target's rows into few files and splits a large target over several tasks."""
    out = out or run_dir(spark, "partition-by-key")
    n = 4
    targeted = partition_by_key(_log(spark, tables), n)
    path = os.path.join(out, "by_target")
    targeted.hint("rebalance", "target").write.mode("overwrite").partitionBy("target").parquet(path)
    return spark.read.schema(
        "topic string, partition int, offset bigint, target int"
    ).parquet(path).select(*TP, "offset", "target")


def latest_per_key_job(spark, tables):
    return latest_per_key(_log(spark, tables))


def rate_job(spark, tables):
    return message_rate(_log(spark, tables))


def word_count_job(spark, tables):
    return word_count(sentences(_log(spark, tables)))


def sort_by_frequency_job(spark, tables):
    counts = word_count_job(spark, tables)
    return global_rank(counts, [F.col("count").desc(), F.col("word").asc()], "rank")


SELECT_SQL = """
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", key, value, headers
FROM topic_records WHERE topic IN ('digits', 'sentences')
"""
OFFSET_BOUNDS_SQL = (
    'SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset '
    "FROM topic_records GROUP BY ALL"
)
_LATEST_COMMITS = """
SELECT "group", topic, "partition", arg_max("offset", (committed_at, "offset")) AS position
FROM group_commits GROUP BY ALL
"""
LAG_HISTORY_SQL = """
WITH c AS (SELECT "group", topic, "partition", committed_at, max("offset") AS committed_offset FROM group_commits GROUP BY ALL),
e AS (
  SELECT c.*, coalesce((SELECT max(r."offset") + 1 FROM topic_records r
    WHERE r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at), 0) AS log_end_offset
  FROM c
)
SELECT "group", topic, "partition", committed_at::TIMESTAMP AS committed_at, committed_offset, log_end_offset, greatest(log_end_offset - committed_offset, 0) AS lag FROM e
"""
REPLAY_SQL = f"""
SELECT c."group", r.topic, r."partition", r."offset" FROM topic_records r JOIN ({_LATEST_COMMITS}) c
  ON r.topic = c.topic AND r."partition" = c."partition" WHERE r."offset" >= c.position
"""
RESUME_POSITIONS_SQL = """
SELECT m."group", m.topic, m."partition", max(r."offset") + 1 AS position
FROM (SELECT DISTINCT "group", topic, "partition" FROM group_members WHERE topic IS NOT NULL AND "partition" IS NOT NULL) m
JOIN topic_records r ON r.topic = m.topic AND r."partition" = m."partition" GROUP BY ALL
"""
DELIVERY_SUCCESS_RATE_SQL = """
SELECT count(*) AS sends, count(*) FILTER (WHERE ok) AS successes,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE ok) / count(*) END AS success_percent
FROM send_acks
"""
LATEST_PER_KEY_SQL = """
SELECT topic, "partition", key, "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM topic_records WHERE key IS NOT NULL
) WHERE rn = 1 AND value IS NOT NULL
"""
TTL_SQL = """
SELECT topic, "partition", "offset" FROM topic_records
WHERE epoch_ms(TIMESTAMPTZ '2024-03-08 00:00:00+00') - epoch_ms("timestamp") < 10000
"""
