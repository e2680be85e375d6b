"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import run_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is one of its nodes.

    In every round each node joins the smallest of its neighbours and itself,
    and the graph shrinks to the nodes that others joined. Nodes must be hashes
    or otherwise in random order; the graph then shrinks by a constant factor a
    round, also if it is one long chain. Each round is stored in the shared
    folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "edges-0")
    labels, turn = None, 0
    while labels is None or not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("parent"))
        joined = stored(joined, f"parents-{turn}")
        if labels is None:
            labels = joined.withColumnRenamed("parent", "component")
        else:
            labels = labels.join(joined.withColumnRenamed("node", "component"), "component", "left")
            labels = stored(labels.select("node", F.coalesce("parent", "component").alias("component")), f"labels-{turn}")
        moved = edges.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
        edges = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a <> b").distinct(), f"edges-{turn}")
    return labels
