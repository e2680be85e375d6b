"""Access-log stages on hand-made lines, including malformed ones."""

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from support import rows_of
from kiln.plans import weblog
from kiln.session import run_dir

SITE = weblog.SITE


def line(ip="1.2.3.4", when="02/Mar/2024:12:03:14 +0800", referer=SITE + "video/12", traffic="100"):
    # Invented access line in the server's combined format.
    return f'{ip} - - [{when}] "GET /x HTTP/1.1" 200 {traffic} "www.learnhub.example" "{referer}" body "agent" "-"'


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_stage_renders_time_at_plus_eight_in_any_session_zone(spark):
    df = lines_df(spark, [line(when="02/Mar/2024:23:30:00 +0000"), line(when="02/Mar/2024:12:03:14 +0800")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            staged, _ = weblog.stage_access_lines(df)
            assert sorted(r.time for r in staged.collect()) == ["2024-03-02 12:03:14", "2024-03-03 07:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_stage_rejects_and_noise(spark):
    df = lines_df(
        spark,
        [
            line(),
            line(ip="10.100.0.1"),  # health checker: dropped, not rejected
            line(referer="-"),  # no referer: dropped
            line(when="31/Feb/2024:10:00:00 +0800"),  # impossible date
            "1.2.3.4 - - [02/Mar/2024:12:03:14",  # truncated
            "",
        ],
    )
    staged, rejects = weblog.stage_access_lines(df)
    assert staged.count() == 1
    reasons = sorted(r.reject_reason for r in rejects.collect())
    assert reasons == ["fewer than 12 fields", "fewer than 12 fields", "unparsable time"]


def test_content_classification(spark):
    cases = {
        SITE + "code/1852": ("code", 1852),
        SITE + "learn/85/?src=360onebox": ("learn", 85),
        SITE + "course/list?c=fetool": ("course", 0),
        SITE + "article/publish": ("article", 0),
        SITE + "video/5915/0": ("video", 5915),
        SITE + "video/3069?t=1": ("video", 0),
        SITE + "article/12?x=1": ("article", 12),
        SITE + "video/": ("", 0),
        SITE + "Video/12": ("Video", 0),
        SITE + "video//": ("", 0),
        "http://other.example/video/12": ("", 0),
        "x" + SITE + "video/7": ("video", 7),
        SITE + "video/99999999999999999999999": ("video", 0),
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: (r.cms_type, r.cms_id) for r in weblog.classify_content(df).collect()}
    assert got == cases


def test_facts_reject_bad_traffic_and_find_regions(spark):
    staged = spark.createDataFrame(
        [
            ("2024-03-02 12:00:00", SITE + "video/1", "10", "1.0.0.5"),
            ("2024-03-02 12:00:00", SITE + "video/1", "-", "1.0.0.5"),
            ("2024-03-02 12:00:00", SITE + "video/1", "7", "1.1.0.0"),  # in a gap
            ("2024-03-02 12:00:00", SITE + "video/1", "7", "300.1.1.1"),  # not IPv4
            ("2024-03-03 01:00:00", SITE + "video/1", "7", "2.0.0.1"),  # range spans buckets
        ],
        "time string, url string, traffic string, ip string",
    )
    ranges = spark.createDataFrame(
        [(16777216, 16777471, "North"), (16777472, 16777727, "East"), (33554432 - 70000, 33554432 + 5, "Südland")],
        "lo long, hi long, region string",
    )
    facts, rejects = weblog.build_facts(staged, ranges)
    got = sorted((r.ip, r.city, r.traffic, r.day) for r in facts.collect())
    assert got == [
        ("1.0.0.5", "North", 10, "20240302"),
        ("1.1.0.0", weblog.UNKNOWN_REGION, 7, "20240302"),
        ("2.0.0.1", "Südland", 7, "20240303"),
        ("300.1.1.1", weblog.UNKNOWN_REGION, 7, "20240302"),
    ]
    assert rejects.count() == 1


def test_daily_reports_match_brute_force(spark, tables):
    facts = weblog.facts_job(spark, tables)
    rows = facts.collect()
    reports = weblog.daily_reports(facts).collect()
    from collections import Counter

    def top(counter, n, tie=lambda k: k):
        return sorted(counter.items(), key=lambda kv: (-kv[1], tie(kv[0])))[:n]

    expected = []
    days = sorted({r.day for r in rows})
    with_id = [r for r in rows if r.cms_id != 0]
    for d in days:
        for kind in ("video", "article", "code"):
            c = Counter(r.cms_id for r in with_id if r.day == d and r.cms_type == kind)
            expected += [(kind, d, None, i + 1, k, None, v) for i, (k, v) in enumerate(top(c, 10))]
        t = Counter()
        for r in with_id:
            if r.day == d and r.cms_type == "video":
                t[r.cms_id] += r.traffic
        expected += [("traffic", d, None, i + 1, k, None, v) for i, (k, v) in enumerate(top(t, 10))]
        ipc = Counter(r.ip for r in with_id if r.day == d)
        expected += [("ip", d, None, i + 1, None, k, v) for i, (k, v) in enumerate(top(ipc, 10, lambda s: s.encode()))]
        for city in sorted({r.city for r in with_id if r.day == d}):
            c = Counter(r.cms_id for r in with_id if r.day == d and r.city == city and r.cms_type == "video")
            expected += [("city", d, city, i + 1, k, None, v) for i, (k, v) in enumerate(top(c, 3))]
    assert sorted(map(tuple, reports), key=repr) == sorted(expected, key=repr)


def test_approximate_aggregates_are_close(spark, tables):
    facts = weblog.facts_job(spark, tables).cache()
    exact = {(r.day, r.cms_type): (r.v, r.h) for r in facts.groupBy("day", "cms_type").agg(
        F.count_distinct("ip").alias("v"), F.count(F.lit(1)).alias("h")).collect()}
    for r in weblog.visitors_approx(facts).collect():
        v, h = exact[(r.day, r.cms_type)]
        assert r.hits == h and abs(r.visitors - v) <= 0.05 * v
    traffic = {}
    for r in facts.select("day", "cms_type", "traffic").collect():
        traffic.setdefault((r.day, r.cms_type), []).append(r.traffic)
    for r in weblog.traffic_percentiles(facts).collect():
        vals = sorted(traffic[(r.day, r.cms_type)])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_facts_round_trip_keeps_day_as_text(spark, tables):
    facts = weblog.facts_scan_job(spark, tables)
    assert dict(facts.dtypes)["day"] == "string"
    assert all(len(r.day) == 8 for r in facts.select("day").distinct().collect())
    plan = facts.where(F.col("day") == "20240302")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(day#\d+ = 20240302\)", plan)


def test_hit_time_does_not_follow_clock_changes_of_the_session(spark):
    # Made-up line at the hour when New York sets its clocks back.
    line = '1.2.3.4 - - [03/Nov/2024:14:30:00 +0800] "GET / HTTP/1.1" 200 5 "h" "http://x/" "-" "agent" "-" "-"'
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        parsed = weblog.parse_access_lines(spark.createDataFrame([(line,)], "line string")).select("time").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert parsed.time == "2024-11-03 14:30:00"


def test_loads_keep_their_rejects_and_replace_only_themselves(spark):
    path = os.path.join(run_dir(spark, "loads"), "facts")
    geo = spark.createDataFrame([], "lo long, hi long, region string")
    weblog.store_load(lines_df(spark, ["short", line(traffic="-")]), geo, path, "a")
    assert weblog.read_facts(spark, path).count() == 0
    for _ in range(2):
        weblog.store_load(lines_df(spark, ["also short", line()]), geo, path, "b")
    assert weblog.read_facts(spark, path).count() == 1
    assert rows_of(weblog.read_rejects(spark, path).collect()) == [
        ("a", line(traffic="-"), weblog.BAD_TRAFFIC),
        ("a", "short", "fewer than 12 fields"),
        ("b", "also short", "fewer than 12 fields"),
    ]


@pytest.fixture
def database():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_published_reports_replace_only_chosen_days(spark, tables, database):
    facts = weblog.facts_job(spark, tables)
    first, second, *_ = weblog.fact_days(facts)
    weblog.publish_reports(spark, facts, [first, second], *database)
    want = rows_of(weblog.daily_reports(facts.where(F.col("day").isin(first, second))).collect())
    assert rows_of(weblog.published_reports(spark, *database).collect()) == want
    weblog.publish_reports(spark, facts.where("false"), [second], *database)
    assert rows_of(weblog.published_reports(spark, *database).collect()) == [r for r in want if r[1] == first]


@pytest.fixture
def schema(spark):
    path = run_dir(spark, "reports")
    name = os.path.basename(path).replace("-", "_")
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{path}'")
    return name


def test_reports_in_the_catalog_replace_only_chosen_days(spark, tables, schema):
    facts = weblog.facts_job(spark, tables)
    first, second, *_ = weblog.fact_days(facts)
    for _ in range(2):
        weblog.publish_in_catalog(spark, facts, [first, second], schema)
    want = rows_of(weblog.daily_reports(facts.where(F.col("day").isin(first, second))).collect())
    assert rows_of(weblog.catalog_reports(spark, schema).collect()) == want
    weblog.publish_in_catalog(spark, facts.where("false"), [second], schema)
    assert rows_of(weblog.catalog_reports(spark, schema).collect()) == [r for r in want if r[1] == first]
