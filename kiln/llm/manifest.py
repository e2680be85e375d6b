"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of a hash tree. Within each group they stand in the order of
their ids, and every ``FAN_OUT`` neighbours become one node, level by level,
until one is left: the group's subroot. The subroots form the top of the tree in
the same way. Whoever holds the root can check any single row from the digests
beside its way up.

Every built node is stored as a row that names its parent and holds the digests
of its children. A recursive query climbs these rows to the root and gathers the
nodes on the way. Up to ``FAN_OUT ** 2`` leaves have the same way above their own
node, so one row climbs for all of them. Their proofs are the siblings on that
way. The digest of each leaf as it is found now, which may differ from the one
that the tree was built from, is folded along it.

Digests are SHA-256. They are stored as 32 bytes each, and read as lower-case
hex text wherever they are hashed again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import maybe_broadcast, stored
from kiln.session import run_dir

FAN_OUT = 8
_TOP = 32  # levels of the tree over the subroots count from here
_NO_LIMIT = {"spark.sql.cteRecursionRowLimit": "-1"}

# From the parents of the runs of leaves to the root. ``slots`` are the places of the nodes in the next one on the way.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT node AS start, parent, slot, array(struct(children, lone, joins_groups)) AS way, CAST(array() AS array<int>) AS slots
  FROM {nodes} WHERE over_runs
  UNION ALL
  SELECT c.start, n.parent, n.slot, concat(c.way, array(struct(n.children, n.lone, n.joins_groups))), concat(c.slots, array(c.slot))
  FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT start, way, slots FROM climb WHERE parent IS NULL
"""


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row's values, each written as its length in UTF-8 bytes, a colon and the value; ``-`` for a null.

    The lengths keep the values apart, so different rows never read the same.
    """
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _digest(children: Column) -> Column:
    """The digest over digests that stand one after the other."""
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def numbered(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` stored in the order of (grp, id, leaf), nulls first, with their ``place`` in the group.

    ``place`` counts from 0, ``start`` is the group's first position among all
    rows and ``size`` its number of rows. Ranges of the order go to different
    tasks, also within a group; only row counts pass between them.
    """
    spark = rows.sparkSession
    order = [F.col(c).asc_nulls_first() for c in ("grp", "id", "leaf")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    held = spark.read.parquet(path).withColumn("_task", F.shiftright("_at", 33)).withColumn("_in_task", F.col("_at").bitwiseAND((1 << 33) - 1))
    parts = stored(held.groupBy("_task", "grp").agg(F.count(F.lit(1)).alias("n"), F.min("_in_task").alias("first")), "manifest-parts")
    tasks = parts.groupBy("_task").agg(F.sum("n").alias("n"))  # as many rows as tasks
    tasks = tasks.select("_task", (F.sum("n").over(Window.orderBy("_task")) - F.col("n")).alias("offset"))
    parts = parts.join(tasks, "_task")
    groups = parts.groupBy("grp").agg(F.min(F.col("offset") + F.col("first")).alias("start"), F.sum("n").alias("size")).withColumnRenamed("grp", "g")
    parts = parts.join(groups, F.col("grp").eqNullSafe(F.col("g"))).select(F.col("_task").alias("t"), "g", "offset", "start", "size")
    # A task holds a bounded number of rows, so no group is met in one place here.
    placed = held.join(maybe_broadcast(stored(parts, "manifest-places")), (F.col("_task") == F.col("t")) & F.col("grp").eqNullSafe(F.col("g")))
    return placed.withColumn("place", F.col("offset") + F.col("_in_task") - F.col("start")).drop("_at", "_task", "_in_task", "t", "g", "offset")


def _node(level: int, start: Column, run: Column) -> Column:
    """The number of a node: the position of the first leaf under it, and its level in the low six bits."""
    return (start + run * FAN_OUT ** (level % _TOP)) * 64 + level


def grow(leaves: DataFrame, folder: str, first_level: int = 1) -> list[DataFrame]:
    """The levels of the trees over (start, place, size, digest), each stored before the next is built.

    One row for each node: its parent and slot there, null at the top of its
    tree, and its children. A tree of one leaf has one node, with the leaf's own
    digest.
    """
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 0
    level, nodes, levels = first_level, leaves, []
    while largest > 1 or not levels:
        run = F.floor(F.col("place") / FAN_OUT)
        found = nodes.groupBy("start", "size", run.alias("run")).agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("c"))
        children = F.unhex(F.array_join(F.transform("c", lambda c: F.hex(c["digest"])), ""))
        found = found.select("start", "run", (F.col("size") == 1).alias("lone"), F.ceil(F.col("size") / FAN_OUT).alias("size"), children.alias("children"))
        linked = F.col("size") > 1
        found = found.select(
            "start", "run", "size", "lone", "children", F.when(F.col("lone"), F.col("children")).otherwise(_digest(F.col("children"))).alias("digest"),
            _node(level, F.col("start"), F.col("run")).alias("node"),
            F.when(linked, _node(level + 1, F.col("start"), F.floor(F.col("run") / FAN_OUT))).alias("parent"),
            F.when(linked, F.col("run") % FAN_OUT).cast("int").alias("slot"))
        found.write.parquet(f"{folder}/level-{level}")
        levels.append(spark.read.parquet(f"{folder}/level-{level}"))
        nodes = levels[-1].where("size > 1").select("start", "size", F.col("run").alias("place"), "digest")
        largest, level = -(-largest // FAN_OUT), level + 1
    return levels


def check(leaves: DataFrame) -> DataFrame:
    """Proves every row of (id, grp, leaf, found) against the root over all ``leaf`` digests.

    ``found`` is the digest of the row as it is now. Returns ``id``, ``leaf``,
    ``subroot`` of its group, ``root``, ``proof_sha256`` over the siblings on its
    way up, ``folded_root`` as it follows from ``found`` and these siblings, and
    ``verified``: whether that is the root. Digests are lower-case hex.

    Null ids and groups come first in their order and are treated like others.
    Rows with one id stand in the order of their digests; equal rows are leaves
    of their own. An empty table has no rows and no root.
    """
    spark = leaves.sparkSession
    folder = run_dir(spark, "manifest")
    # Stored before they are put in order: ordering reads them twice, and their rows are long.
    leaves = stored(leaves.select("id", "grp", "leaf", "found"), "manifest-digests")
    placed = numbered(leaves, f"{folder}/leaves")
    levels = grow(placed.select("start", "place", "size", F.col("leaf").alias("digest")), f"{folder}/groups")
    subroots = reduce(DataFrame.union, [level.where("parent IS NULL").select("start", "digest") for level in levels])
    tops = numbered(subroots.select(F.lit(0).alias("grp"), F.col("start").alias("id"), F.col("digest").alias("leaf")), f"{folder}/subroots")
    top = grow(tops.select("start", "place", "size", F.col("leaf").alias("digest")), f"{folder}/top", _TOP + 1)

    links = stored(tops.select(F.col("id").alias("start"), _node(_TOP + 1, F.lit(0), F.floor(F.col("place") / FAN_OUT)).alias("parent"), (F.col("place") % FAN_OUT).cast("int").alias("slot")), "manifest-links")
    columns = ["node", "parent", "slot", "children", "lone"]

    def joined(level: DataFrame) -> DataFrame:
        """The nodes of a level of the groups' trees, their subroots linked to the top."""
        ends = level.where("parent IS NULL").drop("parent", "slot").join(maybe_broadcast(links), "start")
        return level.where("parent IS NOT NULL").select(columns).union(ends.select(columns))

    # Runs are below the second level of their group or, in small groups, below the first one of the top.
    nodes = [joined(level).select("*", F.lit(False).alias("joins_groups"), F.lit(k == 0).alias("over_runs")) for k, level in enumerate(levels[1:])]
    nodes += [level.select(*columns, F.lit(k == 0).alias("joins_groups"), F.lit(k == 0).alias("over_runs")) for k, level in enumerate(top)]
    nodes = stored(reduce(DataFrame.union, nodes), "manifest-nodes")

    before = {key: spark.conf.get(key, None) for key in _NO_LIMIT}
    for key, value in _NO_LIMIT.items():
        spark.conf.set(key, value)
    try:
        ways = stored(spark.sql(CLIMB_SQL, nodes=nodes), "manifest-ways")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    # The lowest nodes, with their leaves as they are found now.
    members = placed.withColumn("node", _node(1, F.col("start"), F.floor(F.col("place") / FAN_OUT)))
    members = members.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "found"))).alias("members"))
    runs = members.join(joined(levels[0]), "node").join(ways.withColumnRenamed("start", "parent").hint("merge"), "parent")

    def beside(children: Column, k: Column) -> tuple[Column, Column]:
        return F.substring(children, F.lit(1), 32 * k), F.substring(children, 32 * k + 33, F.lit(32 * FAN_OUT))

    def step(node: Column, k: Column) -> Column:
        ahead, behind = beside(node["children"], k)
        own = F.when(node["joins_groups"], F.substring(node["children"], 32 * k + 1, F.lit(32)))
        return F.struct(ahead.alias("ahead"), behind.alias("behind"), node["lone"].alias("lone"), own.alias("subroot"))

    def fold(digest: Column, at: Column) -> Column:
        return F.when(at["lone"], digest).otherwise(_digest(F.concat(at["ahead"], digest, at["behind"])))

    def proved(m: Column, k: Column) -> Column:
        ahead, behind = beside(F.col("children"), k)
        first = F.when(F.col("lone"), m["found"]).otherwise(_digest(F.concat(ahead, m["found"], behind)))
        return F.struct(m["id"].alias("id"), m["leaf"].alias("leaf"), F.concat(ahead, behind, "siblings").alias("proof"), F.aggregate("steps", first, fold).alias("folded"))

    runs = runs.withColumn("steps", F.zip_with("way", F.concat(F.array("slot"), "slots"), step))
    siblings = F.aggregate("steps", F.lit(b""), lambda found, at: F.concat(found, at["ahead"], at["behind"]))
    subroot = F.filter("steps", lambda at: at["subroot"].isNotNull())[0]["subroot"]
    runs = runs.select("members", "children", "lone", "steps", siblings.alias("siblings"), subroot.alias("subroot"))
    rows = runs.select("subroot", F.inline(F.transform("members", proved)))
    root = top[-1].where("parent IS NULL").select("digest").first()
    root = F.lit(root.digest if root else None).cast("binary")
    return rows.select("id", _text(F.col("leaf")).alias("leaf"), _text(F.col("subroot")).alias("subroot"), _text(root).alias("root"),
                       F.sha2(_text(F.col("proof")), 256).alias("proof_sha256"), _text(F.col("folded")).alias("folded_root"), (F.col("folded") == root).alias("verified"))
