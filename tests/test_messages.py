"""Message-log jobs, payload encodings and the key partitioner."""

from datetime import datetime, timezone

import pytest

from support import rows_of
from kiln.functions.hashing import murmur2
from kiln.operators import joins
from kiln.plans import messages, payloads


def test_murmur2_known_values():
    # Known values of the 32-bit MurmurHash2 that the common producer client uses.
    assert murmur2(b"21") == -973932308
    assert murmur2(b"foobar") == -790332482
    assert murmur2(b"a-little-bit-long-string") == -985981536
    assert murmur2(b"abc") == 479470107


def test_partition_by_key(spark, tables):
    log = messages._log(spark, tables)
    got = {(r.topic, r.partition, r.offset): r.target for r in messages.partition_by_key(log, 4).collect()}
    for r in log.select("topic", "partition", "offset", "key").collect():
        want = r.offset % 4 if r.key is None else (murmur2(bytes(r.key)) & 0x7FFFFFFF) % 4
        assert got[(r.topic, r.partition, r.offset)] == want


def test_header_ttl(spark):
    def hdr(k, n, size=8):
        return {"key": k, "value": n.to_bytes(size, "big", signed=True)}

    as_of = datetime(2024, 3, 8, tzinfo=timezone.utc)
    ts = datetime(2024, 3, 7, 23, 59, 50, tzinfo=timezone.utc)  # 10 s old
    rows = [
        ("t", 0, 1, ts, [hdr("ttl", 20)]),  # kept
        ("t", 0, 2, ts, [hdr("ttl", 5)]),  # expired
        ("t", 0, 3, ts, [hdr("TTL", 5), hdr("ttl", 30)]),  # last header wins: kept
        ("t", 0, 4, ts, [hdr("ttl", 5, 4)]),  # wrong length: no TTL
        ("t", 0, 5, ts, [hdr("ttl", -1)]),  # non-positive: never expires
        ("t", 0, 6, ts, [hdr("ttl", 10)]),  # age equals TTL: expired
        ("t", 0, 7, ts, []),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                     "headers array<struct<key:string,value:binary>>")
    kept = sorted(r.offset for r in messages.header_ttl_filter(df, as_of).collect())
    assert kept == [1, 3, 4, 5, 7]


def test_consumer_lag_against_rules(spark, tables):
    log = messages._log(spark, tables)
    commits = messages.read_table(spark, tables, "group_commits")
    members = messages.read_table(spark, tables, "group_members")
    got = rows_of(messages.consumer_lag(log, commits, members).collect())
    ends = {}
    for r in log.select("topic", "partition", "offset").collect():
        ends[(r.topic, r.partition)] = max(ends.get((r.topic, r.partition), 0), r.offset + 1)
    latest = {}
    for r in commits.collect():
        k = (r.group, r.topic, r.partition)
        if k not in latest or (r.committed_at, r.offset) > latest[k][0]:
            latest[k] = ((r.committed_at, r.offset), r.offset)
    committed = {k: v[1] for k, v in latest.items()}
    groups_with_commit = {k[0] for k in committed}
    expected, covered = [], set()
    for m in members.collect():
        if m.state != "Stable" or m.group not in groups_with_commit:
            continue
        if m.topic is None:
            expected.append((m.group, None, None, None, None, None, m.consumer_id, m.host, m.client_id))
            continue
        cur = committed.get((m.group, m.topic, m.partition))
        end = ends.get((m.topic, m.partition), 0)
        lag = None if cur is None else max(end - cur, 0)
        expected.append((m.group, m.topic, m.partition, cur, end, lag, m.consumer_id, m.host, m.client_id))
        covered.add((m.group, m.topic, m.partition))
    for k, cur in committed.items():
        if k not in covered:
            end = ends.get((k[1], k[2]), 0)
            expected.append((*k, cur, end, max(end - cur, 0), "-", "-", "-"))
    assert got == rows_of(expected)


def test_global_rank_is_consecutive(spark, tables):
    ranked = messages.sort_by_frequency_job(spark, tables).collect()
    ordered = sorted(ranked, key=lambda r: (-r["count"], r.word.encode()))
    assert [r["rank"] for r in ordered] == list(range(1, len(ranked) + 1))


def test_word_split_rules(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("   ",), ("A a",), (None,)], "text string")
    got = {r.word: r["count"] for r in messages.word_count(df.where("text is not null")).collect()}
    assert got == {"a": 2, "": 2, "b": 1, "A": 1}


def test_framed_round_trip(spark, tables):
    ops = messages.read_table(spark, tables, "user_info_ops")
    framed = payloads.export_framed(ops, "seq", ["name", "op"])
    parsed, rejects = payloads.ingest_framed(framed.select(
        framed.seq.alias("offset"), framed.seq.cast("int").alias("partition"), framed.payload.alias("value")),
        fields=("name", "op"))
    assert rejects.count() == 0
    want = rows_of((r.seq, r.name or "", r.op) for r in ops.collect())
    assert rows_of((r.offset, r.name, r.op) for r in parsed.collect()) == want


def test_framed_example_and_rejects(spark):
    df = spark.createDataFrame([("a", "bc")], "name string, op string")
    payload = payloads.export_framed(df.withColumn("k", df.name), "k", ["name", "op"]).first().payload
    assert bytes(payload).hex() == "00000001610000000" + "26263"
    bad = [b"\x00\x00\x00", b"\x00\x00\x00\x09ab\x00\x00\x00\x00", b"\xff\xff\xff\xff\x00\x00\x00\x00",
           b"\x00\x00\x00\x01\xff\x00\x00\x00\x00"]
    records = spark.createDataFrame([(0, i, b) for i, b in enumerate(bad)] + [(0, 9, None)],
                                    "partition int, offset long, value binary")
    ok, rejects = payloads.ingest_framed(records)
    assert [r.offset for r in ok.collect()] == [9]
    assert sorted(r.offset for r in rejects.collect()) == [0, 1, 2, 3]


def test_protobuf_round_trip_and_rejects(spark, tables):
    ops = messages.read_table(spark, tables, "user_info_ops")
    encoded = payloads.export_protobuf(ops, "seq", ["name", "op"])
    records = encoded.select(encoded.seq.alias("offset"), encoded.seq.cast("int").alias("partition"),
                             encoded.payload.alias("value"))
    parsed, rejects = payloads.ingest_protobuf(records, fields=("name", "op"))
    assert rejects.count() == 0
    assert rows_of((r.offset, r.name, r.op) for r in parsed.collect()) == rows_of(
        (r.seq, r.name, r.op) for r in ops.collect())
    assert payloads.parse_string_fields(b"\x0a\x01a\x18\x96\x01\x0a\x02bc", (1, 2)) == ["bc", None]
    for broken in (b"\x0a\x05ab", b"\x08", b"\x0d\x00\x00\x00\x00", b"\x0a\x01\xff"):
        with pytest.raises(payloads.MalformedMessage):
            payloads.parse_string_fields(broken, (1, 2))


def test_small_tables_are_broadcast_by_measured_size(spark, tables_01, monkeypatch):
    log = messages._log(spark, tables_01)
    commits = messages.read_table(spark, tables_01, "group_commits")
    ranges = messages.offset_bounds(log).selectExpr(*messages.TP, "first_offset as from_offset", "next_offset as until_offset")
    # Below the estimate of the grouped log, above the size of the stored ranges.
    monkeypatch.setattr(joins.maybe_broadcast, "__defaults__", (5000,))
    assert joins.estimated_bytes(ranges) > 5000
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (messages.offset_range(log, ranges), messages.replay_from_commits(log, commits)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_prefix_and_rate(spark):
    def at(minute, second):
        return datetime(2024, 3, 1, 10, minute, second, tzinfo=timezone.utc)

    log = spark.createDataFrame(
        [("t", at(0, 0), b"\xff"), ("t", at(0, 59), None), ("t", at(1, 0), b"x"), ("u", at(1, 5), b"")],
        "topic string, timestamp timestamp, value binary",
    )
    values = [r.value and bytes(r.value) for r in messages.prefix_value(log, "é-").collect()]
    assert values == ["é-".encode() + b"\xff", None, "é-x".encode(), "é-".encode()]
    rates = messages.message_rate(log).selectExpr("topic", "unix_seconds(minute_start) % 3600 div 60", "messages", "per_second")
    assert rows_of(rates.collect()) == [("t", 0, 2, round(2 / 60, 9)), ("t", 1, 1, round(1 / 60, 9)), ("u", 1, 1, round(1 / 60, 9))]
