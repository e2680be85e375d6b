"""The Merkle manifest against a tree built in plain Python. All rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kiln.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the siblings before and behind it on every level."""
    ways = [[] for _ in leaves]
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[at : at + 8] for at in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    ways[leaf].append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1 :]]))
        nodes = [(digest(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], ways


def plain_check(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    ordered = [groups[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [plain_tree([leaf for _, _, leaf, _ in group]) for group in ordered]
    root, top = plain_tree([subroot for subroot, _ in trees])
    for group, (subroot, ways), above in zip(ordered, trees, top):
        for (i, _, leaf, found), way in zip(group, ways):
            proof, folded = "", found
            for before, behind in way + above:
                proof, folded = proof + "".join(before + behind), digest(*before, folded, *behind)
            yield i, leaf, subroot, root, digest(proof), folded, folded == root


SIZES = {
    "one row": {"a": 1},
    "one group": {"a": 65},
    "groups of all sizes": {None: 3, "a": 1, "b": 8, "é": 9, "z": 130} | {f"lone-{k}": 1 for k in range(9)},
}


@pytest.mark.parametrize("name", SIZES)
def test_proofs_match_a_plain_tree(spark, name):
    rows = [(None if k == 1 else k // 2, group, digest(str(k), str(group)), digest("changed" if k % 3 == 0 else str(k), str(group)))
            for group, size in SIZES[name].items() for k in range(size)]
    rows += rows[:1] * (len(rows) > 1)  # a repeated row is a leaf of its own
    frame = spark.createDataFrame(rows, "id long, grp string, leaf string, found string").repartition(5)
    found = manifest.check(frame.withColumn("leaf", F.unhex("leaf")).withColumn("found", F.unhex("found"))).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_check(rows), key=repr)


def test_leaves_with_a_common_way_to_the_root_climb_as_one_row(spark, monkeypatch):
    kept, stored = {}, manifest.stored

    def keep(rows, name):
        kept[name] = stored(rows, name)
        return kept[name]

    monkeypatch.setattr(manifest, "stored", keep)
    leaf = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    rows = spark.range(130).select("id", F.lit("a").alias("grp"), leaf.alias("leaf"), leaf.alias("found"))
    assert manifest.check(rows).where("verified").count() == 130
    assert kept["manifest-ways"].count() == 4  # three nodes of up to 64 leaves each, and the top


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.check(spark.createDataFrame([], "id long, grp string, leaf binary, found binary")).collect() == []


def test_row_digests_tell_values_nulls_and_columns_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", "é"), (None, None)]
    frame = spark.createDataFrame(rows, "x string, y string")
    found = [r.d for r in frame.select(F.lower(F.hex(manifest.row_digest([F.col("x"), F.col("y")]))).alias("d")).collect()]
    assert found[0] == digest("2:ab1:c") and found[4] == digest("0:2:é") and len(set(found)) == len(rows)
