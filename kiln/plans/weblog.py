"""Web access-log application: raw lines to staged fields, a day-partitioned
fact table with regions, and six daily rankings.

The three stages are plain DataFrame transforms, so the whole path from text to
rankings is one lazy plan; storing the staged text or the fact table is an
optional step in between.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kiln.functions.net import ipv4_to_long
from kiln.functions.text import split_dropping_trailing, words
from kiln.operators.columns import with_computed
from kiln.operators.joins import range_lookup
from kiln.operators.ranking import top_n
from kiln.operators.rejects import stored_apart
from kiln.session import read_table, run_dir
from kiln.sources import catalog, jdbc

# Site whose pages are classified, and addresses whose hits are noise.
SITE = "http://www.learnhub.example/"
BLOCKED_IPS = ("10.100.0.1",)
# Region used when an address is in no known range.
UNKNOWN_REGION = "全球"
# Offset in which hit times are published, and the raw time layout.
PUBLISH_OFFSET = "+08:00"
RAW_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Content types whose second path piece must be a whole number to be an id.
NUMERIC_ID_TYPES = ("video", "code", "learn")

FACT_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("cms_type", StringType()),
        StructField("cms_id", LongType()),
        StructField("traffic", LongType()),
        StructField("ip", StringType()),
        StructField("city", StringType()),
        StructField("time", StringType()),
        StructField("day", StringType()),
    ]
)
STAGED_COLUMNS = ("time", "url", "traffic", "ip")
BAD_TRAFFIC = "traffic is not an integer"
# Stored loads: facts and rejected lines side by side, told apart by ``status``.
STORED_SCHEMA = StructType(
    FACT_SCHEMA.fields + [StructField(c, StringType()) for c in ("line", "reject_reason", "status", "load")]
)
# Table of each report, with the columns that it holds.
REPORT_TABLES = {
    "video": ("day_video_access_topn_stat", ("day", "cms_id", "value")),
    "city": ("day_video_city_access_topn_stat", ("day", "city", "cms_id", "value", "times_rank")),
    "traffic": ("day_video_traffics_topn_stat", ("day", "cms_id", "value")),
    "article": ("day_article_access_topn_stat", ("day", "cms_id", "value")),
    "code": ("day_code_access_topn_stat", ("day", "cms_id", "value")),
    "ip": ("day_ip_access_topn_stat", ("day", "ip", "value")),
}
REPORT_COLUMN_TYPES = {"day": "VARCHAR(8)", "city": "VARCHAR(200)", "ip": "VARCHAR(200)"}


def render_at_offset(ts: Column, offset: str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` at a fixed offset like ``+08:00``.

    Worked out from the instant alone, so clock changes of the session's time
    zone have no effect.
    """
    seconds = int(offset[0] + "1") * (int(offset[1:3]) * 3600 + int(offset[4:6]) * 60)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.substring(F.timestamp_add("SECOND", F.unix_seconds(ts) + seconds, epoch).cast("string"), 1, 19)


def parse_access_lines(lines: DataFrame, offset: str = PUBLISH_OFFSET, with_status: bool = False) -> DataFrame:
    """Tokenise raw access lines and parse the hit time.

    Adds ``ip``, ``url`` (the quoted referer, quotes removed), ``traffic`` (raw
    text), ``time`` (rendered at ``offset``) and ``reject_reason``, which is null
    for a usable line. With ``with_status`` also ``status`` (raw text) and
    ``hit_at``, the time as an instant.
    """
    tokens = with_computed(lines, {"_tok": words("line", exact_empty=False)})
    raw_time = F.regexp_replace(F.concat_ws(" ", F.get("_tok", 3), F.get("_tok", 4)), r"^\[|\]$", "")
    parsed = with_computed(tokens, {"_ts": F.try_to_timestamp(raw_time, F.lit(RAW_TIME_FORMAT))})
    fields = {
        "ip": F.get("_tok", 0),
        "url": F.replace(F.get("_tok", 11), F.lit('"'), F.lit("")),
        "traffic": F.get("_tok", 9),
        "time": render_at_offset(F.col("_ts"), offset),
        "reject_reason": F.when(F.size("_tok") < 12, F.lit("fewer than 12 fields")).when(
            F.col("_ts").isNull(), F.lit("unparsable time")
        ),
    }
    if with_status:
        fields |= {"status": F.get("_tok", 8), "hit_at": F.col("_ts")}
    return with_computed(parsed, fields).drop("_tok", "_ts")


def is_noise(blocked_ips=BLOCKED_IPS) -> Column:
    """Hits from a blocked address or without a referer."""
    return F.col("ip").isin(*blocked_ips) | (F.col("url") == "-")


def checked_lines(lines: DataFrame, blocked_ips=BLOCKED_IPS) -> DataFrame:
    """Parsed lines with a ``reject_reason``, null for good ones, without noise."""
    parsed = parse_access_lines(lines)
    return parsed.where(F.col("reject_reason").isNotNull() | ~is_noise(blocked_ips))


def stage_access_lines(lines: DataFrame, blocked_ips=BLOCKED_IPS) -> tuple[DataFrame, DataFrame]:
    """First stage: ``(staged, rejects)``.

    ``staged`` holds ``time, url, traffic, ip`` for every well-formed line that
    is neither from a blocked address nor without a referer. ``rejects`` keeps
    the malformed lines with a reason.
    """
    parsed = parse_access_lines(lines)
    ok = parsed.where(F.col("reject_reason").isNull())
    staged = ok.where(~is_noise(blocked_ips)).select(*STAGED_COLUMNS)
    rejects = parsed.where(F.col("reject_reason").isNotNull()).drop("ip", "url", "traffic", "time")
    return staged, rejects


def classify_content(df: DataFrame, url: str = "url", site: str = SITE) -> DataFrame:
    """Add ``cms_type`` and ``cms_id`` for the site URL in column ``url``.

    The text after the first occurrence of ``site`` is split on ``/`` with
    trailing empty pieces dropped. With fewer than two pieces the hit has no
    type and id 0. Otherwise the first piece is the type; ``video``, ``code``
    and ``learn`` take the second piece as id when it is wholly digits, an
    ``article`` takes its leading digits, and everything else has id 0.

    Each step is its own column so the split runs once per row.
    """
    at = F.instr(F.col(url), site)
    rest = F.when(at > 0, F.col(url).substr(at + len(site), F.lit(1 << 30)))
    pieces = with_computed(df, {"_pieces": split_dropping_trailing(rest, "/", exact_empty=False)})
    typed = F.coalesce(F.size("_pieces") >= 2, F.lit(False))
    kind = F.get("_pieces", 0)
    second = F.get("_pieces", 1)
    cms_id = (
        F.when(typed & kind.isin(*NUMERIC_ID_TYPES) & second.rlike("^[0-9]+$"), second.try_cast("long"))
        .when(typed & (kind == "article"), F.regexp_extract(second, "^([0-9]*)", 1).try_cast("long"))
    )
    out = {"cms_type": F.when(typed, kind).otherwise(F.lit("")), "cms_id": F.coalesce(cms_id, F.lit(0).cast("long"))}
    return with_computed(pieces, out).drop("_pieces")


def is_whole_number(text: Column) -> Column:
    return text.rlike("^[+-]?[0-9]+$") & text.try_cast("long").isNotNull()


def to_facts(
    hits: DataFrame, geo_ranges: DataFrame | None, site: str = SITE, default_region: str = UNKNOWN_REGION, keep=()
) -> DataFrame:
    """Staged hits as rows of the fact table, followed by the columns in ``keep``.

    ``city`` comes from a left range join of the IPv4 address against
    ``geo_ranges`` (``lo, hi, region``); pass ``None`` to skip the join when no
    region is needed, which leaves ``city`` null.
    """
    typed = classify_content(hits, "url", site).select(
        "url",
        "cms_type",
        "cms_id",
        F.col("traffic").try_cast("long").alias("traffic"),
        "ip",
        "time",
        F.replace(F.substring("time", 1, 10), F.lit("-"), F.lit("")).alias("day"),
        *keep,
    )
    if geo_ranges is None:
        with_city = typed.withColumn("city", F.lit(None).cast("string"))
    else:
        with_city = range_lookup(typed, ipv4_to_long(F.col("ip")), geo_ranges, "region", "city", default_region)
    return with_city.select(*FACT_SCHEMA.fieldNames(), *keep)


def build_facts(
    staged: DataFrame, geo_ranges: DataFrame | None, site: str = SITE, default_region: str = UNKNOWN_REGION
) -> tuple[DataFrame, DataFrame]:
    """Second stage: ``(facts, rejects)`` from staged hits. Hits whose traffic
    is not a decimal integer are rejected."""
    traffic_ok = is_whole_number(F.col("traffic"))
    rejects = staged.where(~traffic_ok).withColumn("reject_reason", F.lit(BAD_TRAFFIC))
    return to_facts(staged.where(traffic_ok), geo_ranges, site, default_region), rejects


def _ranked(df: DataFrame, report: str, by: list[str], value: str, tie: str, n: int) -> DataFrame:
    top = top_n(df, by, [F.col(value).desc(), F.col(tie).asc()], n, rank_col="rank")
    cols = {
        "report": F.lit(report),
        "day": F.col("day"),
        "city": F.col("city") if "city" in df.columns else F.lit(None).cast("string"),
        "rank": F.col("rank"),
        "cms_id": F.col("cms_id") if "cms_id" in df.columns else F.lit(None).cast("long"),
        "ip": F.col("ip") if "ip" in df.columns else F.lit(None).cast("string"),
        "value": F.col(value).cast("long"),
    }
    return top.select(*[c.alias(k) for k, c in cols.items()])


def daily_reports(facts: DataFrame, n: int = 10, n_city: int = 3) -> DataFrame:
    """Third stage: the six daily rankings in one long table.

    Columns ``report, day, city, rank, cms_id, ip, value``. Reports ``video``,
    ``article`` and ``code`` count hits per id, ``traffic`` sums video bytes,
    ``ip`` counts hits of any type with an id per address, and ``city`` ranks
    videos within each region. Ties go to the smaller id or address.

    The content reports share one aggregate at (day, type, id, city) grain,
    which is much smaller than the facts; the address report aggregates the
    facts separately.
    """
    with_id = facts.where(F.col("cms_id") != 0)
    content = (
        with_id.where(F.col("cms_type").isin("video", "article", "code"))
        .groupBy("day", "cms_type", "cms_id", "city")
        .agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").alias("traffics"))
    )
    per_id = content.groupBy("day", "cms_type", "cms_id").agg(
        F.sum("times").alias("times"), F.sum("traffics").alias("traffics")
    )
    counts = top_n(per_id, ["day", "cms_type"], [F.col("times").desc(), F.col("cms_id").asc()], n, rank_col="rank")
    count_reports = counts.select(
        F.col("cms_type").alias("report"), "day", F.lit(None).cast("string").alias("city"), "rank",
        "cms_id", F.lit(None).cast("string").alias("ip"), F.col("times").alias("value"),
    )
    videos = per_id.where(F.col("cms_type") == "video")
    traffic = _ranked(videos, "traffic", ["day"], "traffics", "cms_id", n)
    by_city = _ranked(content.where(F.col("cms_type") == "video"), "city", ["day", "city"], "times", "cms_id", n_city)
    ips = with_id.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("times"))
    ip_report = _ranked(ips, "ip", ["day"], "times", "ip", n)
    return count_reports.unionByName(traffic).unionByName(by_city).unionByName(ip_report)


def top_videos(facts: DataFrame, n: int = 10) -> DataFrame:
    """Most-viewed videos of every day: ``day, cms_id, times``."""
    hits = (
        facts.where((F.col("cms_type") == "video") & (F.col("cms_id") != 0))
        .groupBy("day", "cms_id")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    return top_n(hits, ["day"], [F.col("times").desc(), F.col("cms_id").asc()], n)


# ---------------------------------------------------------------- jobs over a data folder


def access_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "access_log").select("line")


def top_videos_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw access lines to the ten most-viewed videos of every day, as one plan."""
    staged, _ = stage_access_lines(access_lines(spark, tables))
    facts, _ = build_facts(staged, None)
    return top_videos(facts)


def write_staged(staged: DataFrame, path: str) -> None:
    """Tab-separated text, one hit per line, replacing earlier output."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in STAGED_COLUMNS])
    staged.select(line.alias("value")).write.mode("overwrite").text(path)


def stage_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """First stage as a job: parses the log once, stores hits and rejected lines
    side by side, writes the hits as text and returns them."""
    out = out or run_dir(spark, "access-stage")
    checked = checked_lines(access_lines(spark, tables))
    # Only a rejected line is kept as it was.
    checked = checked.withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line")))
    staged, _ = stored_apart(checked, os.path.join(out, "checked"), rejects_drop=STAGED_COLUMNS)
    staged = staged.select(*STAGED_COLUMNS)
    write_staged(staged, os.path.join(out, "staged"))
    return staged


def facts_and_rejects(lines: DataFrame, geo_ranges: DataFrame, site: str = SITE) -> DataFrame:
    """Both stages in one pass: every line that is not noise, with the eight
    fact columns, ``status`` (``fact`` or ``rejected``) and, for rejects, the
    raw ``line`` and a ``reject_reason``."""
    parsed = checked_lines(lines)
    bad_traffic = F.when(~is_whole_number(F.col("traffic")), F.lit(BAD_TRAFFIC))
    checked = with_computed(
        parsed.withColumnRenamed("reject_reason", "_malformed"),
        {"reject_reason": F.coalesce("_malformed", bad_traffic)},
    )
    rejected = F.col("reject_reason").isNotNull()
    marked = checked.withColumn("line", F.when(rejected, F.col("line"))).withColumn(
        "status", F.when(rejected, F.lit("rejected")).otherwise(F.lit("fact"))
    )
    return to_facts(marked, geo_ranges, site, keep=("line", "reject_reason", "status"))


def store_load(lines: DataFrame, geo_ranges: DataFrame, path: str, load: str) -> None:
    """Adds one load of raw lines to the stored facts and rejects, in one pass.

    Files are partitioned by status, load and day, a few for each day. Storing a
    load again replaces its days; other loads and days stay as they are.
    """
    (
        facts_and_rejects(lines, geo_ranges)
        .withColumn("load", F.lit(load))
        .hint("rebalance", "status", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("status", "load", "day")
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, status: str) -> DataFrame:
    """Stored rows of one status; the explicit schema keeps ``day`` as text
    (partition inference would turn ``20240301`` into a number)."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("status") == status)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Facts of all loads; empty when no load held a valid hit."""
    return read_stored(spark, path, "fact").select(*FACT_SCHEMA.fieldNames())


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines of all loads with the reason: ``load, line, reject_reason``."""
    return read_stored(spark, path, "rejected").select("load", "line", "reject_reason")


def facts_job(spark: SparkSession, tables: str, out: str | None = None, load: str | None = None) -> DataFrame:
    """Second stage as a job: stores day-partitioned facts and the rejects of
    both stages under ``out`` and returns the stored facts. ``load`` names the
    delivery, by default after the folder of tables."""
    path = os.path.join(out or run_dir(spark, "access-facts"), "facts")
    load = load or os.path.basename(os.path.normpath(tables))
    store_load(access_lines(spark, tables), read_table(spark, tables, "geo_ranges"), path, load)
    return read_facts(spark, path)


def facts_scan_job(spark: SparkSession, tables: str) -> DataFrame:
    """The stored fact table read back whole, ``day`` kept as text."""
    return facts_job(spark, tables)


def hourly_traffic_job(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_traffic(facts_job(spark, tables))


def fact_days(facts: DataFrame) -> list[str]:
    """Days that have facts, in order: one short value per day of the log."""
    return [r.day for r in facts.select("day").distinct().orderBy("day").collect()]


def publish_reports(
    spark: SparkSession, facts: DataFrame, days: Sequence[str], url: str, properties: dict, out: str | None = None
) -> None:
    """Ranks the given days and publishes them in the six report tables of a
    database. Only partitions of these days are read. Each day is swapped in all
    six tables in one transaction, also where it has no new rows; other days stay."""
    path = os.path.join(out or run_dir(spark, "access-reports"), "reports")
    daily_reports(facts.where(F.col("day").isin(*days))).write.mode("overwrite").parquet(path)
    ranked = spark.read.parquet(path).withColumnRenamed("rank", "times_rank")
    new_rows = {table: ranked.where(F.col("report") == report).select(*columns)
                for report, (table, columns) in REPORT_TABLES.items()}
    jdbc.replace_days(spark, new_rows, days, url, properties, REPORT_COLUMN_TYPES)


def publish_in_catalog(spark: SparkSession, facts: DataFrame, days: Sequence[str], schema: str) -> None:
    """Like :func:`publish_reports`, with the six report tables in a schema of the catalog.

    They are views of one stored table, so a day is swapped in all six at once.
    """
    ranked = daily_reports(facts.where(F.col("day").isin(*days))).withColumnRenamed("rank", "times_rank")
    catalog.replace_days(spark, f"{schema}.daily_reports", ranked, days, run_dir(spark, "access-reports"))
    for report, (table, columns) in REPORT_TABLES.items():
        rows = f"SELECT {', '.join(columns)} FROM {schema}.daily_reports WHERE report = '{report}'"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {schema}.{table} AS {rows}")


def _together(read: Callable[[str], DataFrame]) -> DataFrame:
    parts = [read(table).select(F.lit(table).alias("table_name"), *columns) for table, columns in REPORT_TABLES.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "table_name", "day", "city", "cms_id", "ip", "value", "times_rank"
    )


def _as_reports(rows: DataFrame) -> DataFrame:
    """Ranks follow from the values, as only the regional table stores them."""
    names = F.create_map(*[F.lit(x) for report, (table, _) in REPORT_TABLES.items() for x in (table, report)])
    rows = rows.withColumn("report", names[F.col("table_name")])
    order = Window.partitionBy("report", "day", "city").orderBy(F.col("value").desc(), "cms_id", "ip")
    return rows.select("report", "day", "city", F.row_number().over(order).alias("rank"), "cms_id", "ip", "value")


def published_tables(spark: SparkSession, url: str, properties: dict) -> DataFrame:
    """Rows of the six report tables of a database: ``table_name, day, city, cms_id,
    ip, value, times_rank``, null where a table lacks the column."""
    return _together(lambda table: spark.read.jdbc(url, table, properties=properties))


def published_reports(spark: SparkSession, url: str, properties: dict) -> DataFrame:
    """The rankings published in a database, in the form of :func:`daily_reports`."""
    return _as_reports(published_tables(spark, url, properties))


def catalog_reports(spark: SparkSession, schema: str) -> DataFrame:
    """The rankings published in the catalog, in the form of :func:`daily_reports`."""
    return _as_reports(_together(lambda table: spark.table(f"{schema}.{table}")))


def reports_job(
    spark: SparkSession, tables: str, url: str, properties: dict, days: Sequence[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Third stage as a job: stores the facts, publishes the reports of ``days``
    (by default of every day with a fact) and returns what is published."""
    facts = facts_job(spark, tables, out)
    publish_reports(spark, facts, fact_days(facts) if days is None else days, url, properties, out)
    return published_reports(spark, url, properties)


def catalog_reports_job(
    spark: SparkSession, tables: str, schema: str, days: Sequence[str] | None = None, out: str | None = None
) -> DataFrame:
    """Like :func:`reports_job`, with the report tables in a schema of the catalog."""
    facts = facts_job(spark, tables, out)
    publish_in_catalog(spark, facts, fact_days(facts) if days is None else days, schema)
    return catalog_reports(spark, schema)


def hourly_traffic(facts: DataFrame) -> DataFrame:
    """Hits and bytes per hour of the hit and region: ``hour, region, hits, bytes``."""
    return facts.groupBy(F.substring("time", 1, 13).alias("hour"), F.col("city").alias("region")).agg(
        F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("bytes")
    )


def visitors_approx(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct addresses and exact hits per day and content type.

    HyperLogLog++ sketches merge map-side, so each task ships one small sketch
    per group whatever the number of addresses.
    """
    return facts.groupBy("day", "cms_type").agg(
        F.approx_count_distinct("ip", rsd).alias("visitors"), F.count(F.lit(1)).alias("hits")
    )


def traffic_percentiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of bytes per hit, per day and
    content type, from mergeable quantile sketches."""
    q = F.percentile_approx("traffic", [0.5, 0.99], accuracy)
    return (
        facts.groupBy("day", "cms_type")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("hits"))
        .select("day", "cms_type", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p99"), "hits")
    )


def facts_without_region(spark: SparkSession, tables: str) -> DataFrame:
    """The facts of the raw log with ``city`` left null, for jobs that need no region."""
    staged, _ = stage_access_lines(access_lines(spark, tables))
    return build_facts(staged, None)[0]


def visitors_job(spark: SparkSession, tables: str) -> DataFrame:
    return visitors_approx(facts_without_region(spark, tables))


def percentiles_job(spark: SparkSession, tables: str) -> DataFrame:
    return traffic_percentiles(facts_without_region(spark, tables))


FACTS_SQL = r"""
-- Facts of the raw lines without regions, as the access-log jobs build them.
WITH tok AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM access_log
), parsed AS (
  SELECT t[1] AS ip, replace(t[12], '"', '') AS url, t[10] AS traffic,
         try_strptime(regexp_replace(t[4] || ' ' || t[5], '^\[|\]$', '', 'g'), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM tok WHERE len(t) >= 12
), pieces AS (
  SELECT *, make_timestamp(epoch_us(ts) + 28800000000::BIGINT) AS local_time,
         CASE WHEN instr(url, 'http://www.learnhub.example/') > 0 THEN
           string_split(regexp_replace(substr(url, instr(url, 'http://www.learnhub.example/') + 28), '/+$', ''), '/') END AS p
  FROM parsed
  WHERE ts IS NOT NULL AND ip <> '10.100.0.1' AND url <> '-'
    AND regexp_matches(traffic, '^[+-]?[0-9]+$') AND try_cast(traffic AS BIGINT) IS NOT NULL
)
SELECT ip, CAST(traffic AS BIGINT) AS traffic, local_time, strftime(local_time, '%Y-%m-%d %H:%M:%S') AS time,
  CASE WHEN len(p) >= 2 THEN p[1] ELSE '' END AS cms_type,
  CASE WHEN len(p) >= 2 AND p[1] IN ('video', 'code', 'learn') AND regexp_matches(p[2], '^[0-9]+$') THEN coalesce(try_cast(p[2] AS BIGINT), 0)
       WHEN len(p) >= 2 AND p[1] = 'article' THEN coalesce(try_cast(regexp_extract(p[2], '^([0-9]*)', 1) AS BIGINT), 0) ELSE 0 END AS cms_id,
  CASE WHEN len(p) >= 2 AND p[1] = 'video' AND regexp_matches(p[2], '^[0-9]+$') THEN nullif(try_cast(p[2] AS BIGINT), 0) END AS video
FROM pieces
"""
TOP_VIDEOS_SQL = r"""
-- Ten most-viewed videos per day, straight from the raw lines.
WITH tok AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM access_log
), parsed AS (
  SELECT t[1] AS ip, replace(t[12], '"', '') AS url, t[10] AS traffic,
         try_strptime(regexp_replace(t[4] || ' ' || t[5], '^\[|\]$', '', 'g'), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM tok WHERE len(t) >= 12
), hits AS (
  SELECT strftime(make_timestamp(epoch_us(ts) + 28800000000::BIGINT), '%Y%m%d') AS day,
         url, traffic
  FROM parsed
  WHERE ts IS NOT NULL AND ip <> '10.100.0.1' AND url <> '-'
    AND regexp_matches(traffic, '^[+-]?[0-9]+$') AND try_cast(traffic AS BIGINT) IS NOT NULL
), pieces AS (
  SELECT day, string_split(regexp_replace(substr(url, instr(url, 'http://www.learnhub.example/') + 28), '/+$', ''), '/') AS p,
         instr(url, 'http://www.learnhub.example/') > 0 AS found
  FROM hits
), vids AS (
  SELECT day, CAST(p[2] AS BIGINT) AS cms_id FROM pieces
  WHERE found AND len(p) >= 2 AND p[1] = 'video' AND regexp_matches(p[2], '^[0-9]+$')
    AND try_cast(p[2] AS BIGINT) <> 0
), counted AS (
  SELECT day, cms_id, count(*) AS times FROM vids GROUP BY day, cms_id
)
SELECT day, cms_id, times FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY times DESC, cms_id) AS rn FROM counted
) WHERE rn <= 10
"""
HOURLY_TRAFFIC_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(ip, '^[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}$') THEN
    list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS address
  FROM ({FACTS_SQL})
)
SELECT substr(time, 1, 13) AS hour, coalesce(region, '{UNKNOWN_REGION}') AS region, count(*) AS hits, sum(traffic)::BIGINT AS bytes
FROM f LEFT JOIN geo_ranges ON address BETWEEN lo AND hi GROUP BY ALL
"""
