"""Visitors of the learning site: their sessions, the time they spend on each page,
whether they come back, and the videos that the same people watch.

All jobs start from the facts of the access log. A visitor is an address; a
shared proxy can hold a large part of all hits, so no step gathers the hits of
one address in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.joins import stored
from kiln.operators.pairs import pairs_within
from kiln.operators.sequences import with_neighbour
from kiln.plans.weblog import FACTS_SQL, facts_without_region
from kiln.session import run_dir

SESSION_GAP = 30 * 60  # seconds without a hit that still continue a session
SESSIONS_SCHEMA = (
    "ip string, session_start string, session_end string, duration_s bigint, hits bigint, traffic bigint, "
    "videos bigint, day string"
)


def seconds_of(time: Column) -> Column:
    """Seconds of a ``yyyy-MM-dd HH:mm:ss`` text since 1970, as its own clock counts them."""
    parts = [F.substring(time, at, 2).cast("long") for at in (12, 15, 18)]
    return F.unix_date(F.substring(time, 1, 10).cast("date")) * 86400 + parts[0] * 3600 + parts[1] * 60 + parts[2]


def is_video(facts: DataFrame) -> Column:
    return (facts["cms_type"] == "video") & (facts["cms_id"] != 0)


def sessions(facts: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """One row per visit: hits of an address that follow each other within ``gap`` seconds.

    Time is cut into slices of ``gap`` seconds. All hits of an address in one
    slice belong to one session, so each slice is a plain sum, added up partially
    before the shuffle. Only slices are then put in order and joined where the
    last hit of one and the first of the next are close enough.
    """
    at = seconds_of(F.col("time"))
    hits = facts.select("ip", "time", "traffic", F.when(is_video(facts), F.col("cms_id")).alias("video"), at.alias("at"), F.floor(at / gap).alias("slice"))
    parts = stored(
        hits.groupBy("ip", "slice", "video").agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.min("time").alias("start"), F.max("time").alias("end"),
            F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("traffic")),
        "visit-parts")
    slices = parts.groupBy("ip", "slice").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.sum("hits").alias("hits"), F.sum("traffic").alias("traffic"))
    in_time = Window.partitionBy("ip").orderBy("slice")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True))
    marked = slices.withColumn("begins", F.when(begins, F.col("first")))
    placed = stored(marked.withColumn("session", F.max("begins").over(in_time)).drop("begins"), "visit-slices")
    watched = parts.where("video IS NOT NULL").join(placed.select("ip", "slice", "session"), ["ip", "slice"])
    watched = watched.groupBy("ip", "session").agg(F.count_distinct("video").alias("videos"))
    whole = placed.groupBy("ip", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), (F.max("last") - F.min("first")).alias("duration_s"),
        F.sum("hits").alias("hits"), F.sum("traffic").alias("traffic"))
    return whole.join(watched, ["ip", "session"], "left").select(
        "ip", "session_start", "session_end", "duration_s", "hits", "traffic", F.coalesce("videos", F.lit(0)).cast("long").alias("videos"))


def watched_together(facts: DataFrame, n: int = 10, least_common: int = 2) -> DataFrame:
    """For each video, the ``n`` others whose viewers are most like its own.

    Similarity is the share of common viewers among those of either video.
    Pairs with fewer than ``least_common`` common viewers prove nothing and are
    left out. A viewer of many videos stands in many pairs; these are spread
    over tasks and counted there by :func:`pairs_within`.
    """
    views = stored(facts.where(is_video(facts)).select("ip", F.col("cms_id").alias("video")).distinct(), "video-views")
    found = pairs_within(views, "ip", "video", n, least_common).withColumnsRenamed({"a": "cms_id", "b": "other_id", "common": "common_viewers"})
    return found.select("cms_id", "rank", "other_id", "common_viewers", "similarity")


def time_on_page(facts: DataFrame, gap: int = SESSION_GAP, slice_seconds: int = 6 * 3600) -> DataFrame:
    """How long visitors stay on each page: ``cms_type, cms_id, visitors, seconds, seconds_per_visitor``.

    Each second in which a visitor is on a page credits that page with the time
    until the visitor's next hit of any kind; after more than ``gap`` seconds
    the visitor has left, which credits nothing. Repeated hits change nothing.
    """
    page = F.when(F.col("cms_id") != 0, F.struct("cms_type", "cms_id"))
    seen = stored(facts.select("ip", seconds_of(F.col("time")).alias("at"), page.alias("page")).distinct(), "page-seconds")
    moments = with_neighbour(seen.select("ip", "at").distinct(), ["ip"], "at", ["at"], "later", slice_seconds, following=True)
    stay = F.col("later.at") - F.col("at")
    moments = moments.select("ip", "at", F.when(stay <= gap, stay).otherwise(F.lit(0)).alias("stay"))
    on_page = seen.where("page IS NOT NULL").join(moments, ["ip", "at"]).groupBy("page", "ip").agg(F.sum("stay").alias("stay"))
    pages = on_page.groupBy("page").agg(F.count(F.lit(1)).alias("visitors"), F.sum("stay").alias("seconds"))
    return pages.select("page.*", "visitors", "seconds", (F.col("seconds") / F.col("visitors")).alias("seconds_per_visitor"))


def retention(facts: DataFrame) -> DataFrame:
    """How many visitors first seen on a day come back on later days.

    Columns ``first_day, days_after, visitors, cohort, retention``; an address has
    at most one row a day before anything is compared.
    """
    days = facts.select("ip", "day").distinct().withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))
    after = F.date_diff(F.to_date("day", "yyyyMMdd"), F.to_date("first_day", "yyyyMMdd"))
    back = stored(days.groupBy("first_day", after.alias("days_after")).agg(F.count(F.lit(1)).alias("visitors")), "visitor-days")
    cohorts = back.where("days_after = 0").select("first_day", F.col("visitors").alias("cohort"))
    return back.join(cohorts, "first_day").select("first_day", "days_after", "visitors", "cohort", (F.col("visitors") / F.col("cohort")).alias("retention"))


def time_on_page_job(spark: SparkSession, tables: str) -> DataFrame:
    return time_on_page(facts_without_region(spark, tables))


def retention_job(spark: SparkSession, tables: str) -> DataFrame:
    return retention(facts_without_region(spark, tables))


def sessions_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Stores all sessions by the day on which they began and returns them."""
    path = os.path.join(out or run_dir(spark, "visitor-sessions"), "sessions")
    day = F.replace(F.substring("session_start", 1, 10), F.lit("-"), F.lit(""))
    found = sessions(facts_without_region(spark, tables)).withColumn("day", day)
    found.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(SESSIONS_SCHEMA).parquet(path).drop("day")


def watched_together_job(spark: SparkSession, tables: str) -> DataFrame:
    return watched_together(facts_without_region(spark, tables))


SESSIONS_SQL = f"""
WITH g AS (
  SELECT *, coalesce(date_diff('second', lag(local_time) OVER w, local_time) > 1800, true) AS begins
  FROM ({FACTS_SQL}) WINDOW w AS (PARTITION BY ip ORDER BY local_time)
), s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY ip ORDER BY local_time) AS session FROM g)
SELECT ip, min(time) AS session_start, max(time) AS session_end, date_diff('second', min(local_time), max(local_time)) AS duration_s,
  count(*) AS hits, sum(traffic)::BIGINT AS traffic, count(DISTINCT video) AS videos
FROM s GROUP BY ip, session
"""
WATCHED_TOGETHER_SQL = f"""
WITH v AS (SELECT DISTINCT ip, video FROM ({FACTS_SQL}) WHERE video IS NOT NULL),
n AS (SELECT video, count(*) AS viewers FROM v GROUP BY video),
c AS (SELECT a.video AS a, b.video AS b, count(*) AS common FROM v a JOIN v b ON a.ip = b.ip AND a.video <> b.video GROUP BY ALL HAVING count(*) >= 2),
r AS (
  SELECT a, b, common, common::DOUBLE / (x.viewers + y.viewers - common) AS similarity
  FROM c JOIN n x ON x.video = a JOIN n y ON y.video = b
), t AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, common DESC, b) AS place FROM r)
SELECT a AS cms_id, place AS rank, b AS other_id, common AS common_viewers, similarity FROM t WHERE place <= 10
"""
TIME_ON_PAGE_SQL = f"""
WITH f AS ({FACTS_SQL}), m AS (SELECT DISTINCT ip, local_time FROM f),
n AS (SELECT *, date_diff('second', local_time, lead(local_time) OVER (PARTITION BY ip ORDER BY local_time)) AS stay FROM m),
p AS (SELECT DISTINCT ip, local_time, cms_type, cms_id FROM f WHERE cms_id <> 0)
SELECT cms_type, cms_id, count(DISTINCT ip) AS visitors, sum(CASE WHEN stay <= 1800 THEN stay ELSE 0 END)::BIGINT AS seconds,
  sum(CASE WHEN stay <= 1800 THEN stay ELSE 0 END) / count(DISTINCT ip) AS seconds_per_visitor
FROM p JOIN n USING (ip, local_time) GROUP BY cms_type, cms_id
"""
RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT ip, local_time::DATE AS day FROM ({FACTS_SQL})),
f AS (SELECT *, min(day) OVER (PARTITION BY ip) AS first FROM d),
c AS (SELECT first, count(DISTINCT ip) AS cohort FROM f GROUP BY first)
SELECT strftime(first, '%Y%m%d') AS first_day, date_diff('day', first, day) AS days_after, count(*) AS visitors, cohort, count(*) / cohort AS retention
FROM f JOIN c USING (first) GROUP BY first, day, cohort
"""
