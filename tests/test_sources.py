"""File sources and look-ups on rows that are made up for the tests."""

from pyspark.sql import functions as F

from kiln.operators import joins
from kiln.plans import cells, payloads, weblog
from kiln.session import run_dir
from kiln.sources import files


def test_texts_that_look_like_numbers_stay_as_written(spark):
    path = run_dir(spark, "csv")
    rows = [("007", "1.50", 3), ("010", "2.00", 4)]
    files.write_csv_with_header(spark.createDataFrame(rows, "a string, b string, n long"), path)
    found = files.scan_csv_inferred(spark, path, "n bigint, a string, b string")
    assert sorted(map(tuple, found.collect())) == [(3, "007", "1.50"), (4, "010", "2.00")]


def test_range_lookup_of_a_table_too_large_to_send_whole(spark, monkeypatch):
    ranges = spark.createDataFrame([(0, 99_999, "a"), (100_000, 300_000, "b")], "lo long, hi long, region string")
    facts = spark.range(0, 400_000, 7_000, 5).union(spark.createDataFrame([(5,)] * 300, "id long"))
    usual = joins.range_lookup(facts, F.col("id"), ranges, "region", "r", "none").collect()
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", -1)
    split = joins.range_lookup(facts, F.col("id"), ranges, "region", "r", "none")
    assert sorted(split.collect()) == sorted(usual) and len(usual) == 358


def test_inputs_are_read_once(spark, tables):
    """The plans behind the jobs' results scan what was stored, never the raw table again."""
    for job in (weblog.stage_job, payloads.ingest_framed_job, payloads.ingest_protobuf_job):
        assert not any(tables in f for f in job(spark, tables).inputFiles())
    read = cells.accumulate_job(spark, tables).inputFiles()
    assert not any("cell_mutations" in f for f in read)


def test_join_of_busy_and_rare_keys(spark):
    facts = spark.createDataFrame([(1, n) for n in range(3000)] + [(k, k) for k in range(2, 1500)], "k long, v long")
    table = facts.groupBy("k").count().selectExpr("k", "k * 2 AS twice", "count")
    found = joins.join_busy(facts, table, "k", "count")
    assert found.columns == ["k", "v", "twice"] and found.count() == 4498 and found.where("twice <> 2 * k").isEmpty()
