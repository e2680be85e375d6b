"""Relational jobs over the order tables: projections, filters, SQL over a
view, joins and routed sums."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.aggregates import group_count, keyed_sum
from kiln.operators.joins import last_wins, left_join, maybe_broadcast
from kiln.session import read_table, run_dir

# Order priorities routed to their own outputs; every other key goes to 4.
PRIORITY_ROUTES = {"1-URGENT": 0, "2-HIGH": 1, "3-MEDIUM": 2, "5-LOW": 3}
DEFAULT_ROUTE = 4


def project_columns(customer: DataFrame) -> DataFrame:
    return customer.select("c_custkey", "c_name", (F.col("c_acctbal") + 10).alias("c_acctbal2"))


def filter_rows(customer: DataFrame) -> DataFrame:
    """Greater-than, inequality and equality under AND; a null test drops the row."""
    return customer.where(
        (F.col("c_acctbal") > 1000) & (F.col("c_mktsegment") != "BUILDING") & (F.col("c_nationkey") == 7)
    ).select("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment")


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, threshold: float) -> DataFrame:
    """Register ``df`` as a view and query it with a bound parameter."""
    df.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT c_custkey, c_name, c_acctbal FROM {view} WHERE c_acctbal > :threshold",
        args={"threshold": threshold},
    )


def high_value_orders_left_join(customer: DataFrame, orders: DataFrame, min_price: float) -> DataFrame:
    """Every customer with each order priced above ``min_price``, or one row of
    nulls; orders without a customer vanish."""
    big = orders.where(F.col("o_totalprice") > min_price).select("o_custkey", "o_orderkey", "o_totalprice")
    joined = left_join(customer.select("c_custkey", "c_name"), big, F.col("c_custkey") == F.col("o_custkey"))
    return joined.select("c_custkey", "c_name", "o_orderkey", "o_totalprice")


def inner_join_filtered(customer: DataFrame, orders: DataFrame, min_price: float) -> DataFrame:
    joined = customer.join(orders, F.col("c_custkey") == F.col("o_custkey"), "inner")
    return joined.where(F.col("o_totalprice") > min_price).select("c_custkey", "c_name", "o_orderkey", "o_totalprice")


def parse_dimension_lines(lines: DataFrame, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """``(dim, rejects)`` from ``line_no, line`` text of ``key<sep>name``.

    A line whose key is not an integer or that lacks a name is rejected with a
    reason; the load goes on.
    """
    parts = lines.select("line_no", "line", F.split("line", sep, 2).alias("_p"))
    key = F.get("_p", 0).try_cast("int")
    reason = F.when(F.size("_p") < 2, F.lit("missing name")).when(key.isNull(), F.lit("key is not an integer"))
    tagged = parts.select("line_no", "line", key.alias("key"), F.get("_p", 1).alias("name"), reason.alias("reject_reason"))
    dim = tagged.where(F.col("reject_reason").isNull()).select("line_no", "key", "name")
    return dim, tagged.where(F.col("reject_reason").isNotNull()).select("line_no", "line", "reject_reason")


def lookup_last_wins(facts: DataFrame, fact_key: str, dim: DataFrame, out_col: str) -> DataFrame:
    """Map-side left lookup: the latest line (largest ``line_no``) of each key
    wins, so facts never multiply. The reduced dimension is broadcast only when
    its estimated size is small; otherwise the planner shuffles."""
    latest = last_wins(dim, ["key"], "line_no").select("key", F.col("name").alias(out_col))
    return facts.join(maybe_broadcast(latest), facts[fact_key] == latest["key"], "left").drop("key")


def java_trim(c: F.Column) -> F.Column:
    """Trim as the JVM's ``String.trim`` does: every character up to U+0020."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def routed_keyed_sums(orders: DataFrame, routes: dict[str, int] = PRIORITY_ROUTES, default: int = DEFAULT_ROUTE) -> DataFrame:
    """Sum of whole cents per priority (untrimmed), each key routed to a bucket
    by its trimmed value."""
    cents = orders.select("o_orderpriority", F.round(F.col("o_totalprice") * 100).cast("long").alias("cents"))
    sums = keyed_sum(cents, "o_orderpriority", "cents", "total_cents")
    route_map = F.create_map(*[x for k, v in routes.items() for x in (F.lit(k), F.lit(v))])
    bucket = F.coalesce(F.try_element_at(route_map, java_trim(F.col("o_orderpriority"))), F.lit(default))
    return sums.select(bucket.cast("int").alias("bucket"), "o_orderpriority", "total_cents")


def write_routed(df: DataFrame, path: str, buckets: int) -> None:
    """One output folder per bucket; rows of a bucket are moved to one task by
    the bucket number itself rather than by its hash."""
    df.repartitionById(buckets, F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)


# ---------------------------------------------------------------- jobs over a data folder


def project_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    return project_columns(read_table(spark, tables, "customer"))


def filter_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return filter_rows(read_table(spark, tables, "customer"))


def sql_over_view_job(spark: SparkSession, tables: str) -> DataFrame:
    return sql_over_view(spark, read_table(spark, tables, "customer"), "customer", 9000.0)


def group_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return group_count(read_table(spark, tables, "customer"), ["c_mktsegment"])


def left_join_job(spark: SparkSession, tables: str) -> DataFrame:
    return high_value_orders_left_join(
        read_table(spark, tables, "customer"), read_table(spark, tables, "orders"), 450000.0
    )


def inner_join_filtered_job(spark: SparkSession, tables: str) -> DataFrame:
    return inner_join_filtered(read_table(spark, tables, "customer"), read_table(spark, tables, "orders"), 490000.0)


def routed_sums_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "routed-sums")
    sums = routed_keyed_sums(read_table(spark, tables, "orders"))
    path = os.path.join(out, "routed")
    write_routed(sums, path, DEFAULT_ROUTE + 1)
    return spark.read.schema("o_orderpriority string, total_cents bigint, bucket int").parquet(path).select(
        "bucket", "o_orderpriority", "total_cents"
    )


PROJECT_COLUMNS_SQL = "SELECT c_custkey, c_name, c_acctbal + 10 AS c_acctbal2 FROM customer"
FILTER_ROWS_SQL = (
    "SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer "
    "WHERE c_acctbal > 1000 AND c_mktsegment <> 'BUILDING' AND c_nationkey = 7"
)
SQL_OVER_VIEW_SQL = "SELECT c_custkey, c_name, c_acctbal FROM customer WHERE c_acctbal > 9000"
GROUP_COUNT_SQL = "SELECT c_mktsegment, count(*) AS count FROM customer GROUP BY c_mktsegment"
LEFT_JOIN_SQL = (
    "SELECT c_custkey, c_name, o_orderkey, o_totalprice FROM customer LEFT JOIN "
    "(SELECT * FROM orders WHERE o_totalprice > 450000.0) o ON c_custkey = o_custkey"
)
INNER_JOIN_FILTERED_SQL = (
    "SELECT c_custkey, c_name, o_orderkey, o_totalprice FROM customer JOIN orders ON c_custkey = o_custkey "
    "WHERE o_totalprice > 490000.0"
)
ROUTED_SUMS_SQL = r"""
SELECT CAST(CASE regexp_replace(o_orderpriority, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
         WHEN '1-URGENT' THEN 0 WHEN '2-HIGH' THEN 1 WHEN '3-MEDIUM' THEN 2 WHEN '5-LOW' THEN 3 ELSE 4 END AS INTEGER) AS bucket,
       o_orderpriority, CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders GROUP BY o_orderpriority
"""
