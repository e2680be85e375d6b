"""Change batches on the sparse table against a step-by-step replay."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from support import rows_of
from kiln.plans import cells
from kiln.session import run_dir

COUNTER = ("cf", "countCol")
PROTECTED = ("cf", "unDeleteCol")


def _is_int(v):
    if v is None:
        return False
    s = v[1:] if v.startswith("-") else v
    return s.isdigit() and s.isascii()


def replay(table_rows, mutation_rows):
    """Apply every mutation in seq order, one at a time."""
    state = {(r.row_key, r.family, r.qualifier): r.value for r in table_rows}
    refused = set()
    for m in mutation_rows:
        if m.op == "delete_cell" and (m.family, m.qualifier) == PROTECTED:
            refused.add(m.request_id)
    for m in sorted(mutation_rows, key=lambda m: m.seq):
        addr = (m.row_key, m.family, m.qualifier)
        if m.op == "put":
            if (m.family, m.qualifier) == COUNTER:
                if not _is_int(m.value):
                    continue
                old = state.get(addr)
                base = int(old) if _is_int(old) else 0
                state[addr] = str(base + int(m.value))
            else:
                state[addr] = m.value
        elif m.request_id in refused:
            continue
        elif m.op == "delete_cell":
            state.pop(addr, None)
            if (m.family, m.qualifier) == COUNTER:
                state.pop((m.row_key, *PROTECTED), None)
        elif m.op == "delete_family":
            for k in [k for k in state if k[0] == m.row_key and k[1] == m.family]:
                del state[k]
        elif m.op == "delete_row":
            for k in [k for k in state if k[0] == m.row_key]:
                del state[k]
    return sorted((*k, v) for k, v in state.items())


def test_apply_mutations_equals_sequential_replay(spark, tables):
    table = cells._cells(spark, tables)
    muts = cells._mutations(spark, tables)
    snapshot, _, _ = cells.apply_mutations(table, muts)
    assert rows_of(snapshot.collect()) == rows_of(replay(table.collect(), muts.collect()))


def test_apply_mutations_on_made_up_batch(spark):
    # Made-up cells and change requests covering the counter and protection rules.
    table = spark.createDataFrame(
        [("r1", "cf", "countCol", "5"), ("r1", "cf", "unDeleteCol", "keep"), ("r1", "fileInfo", "name", "a"),
         ("r2", "cf", "unDeleteCol", "keep")],
        "row_key string, family string, qualifier string, value string",
    )
    muts = spark.createDataFrame(
        [
            (1, 1, "put", "r1", "cf", "countCol", "3"),
            (2, 1, "put", "r1", "cf", "countCol", "x"),
            (3, 2, "delete_cell", "r2", "cf", "unDeleteCol", None),
            (4, 2, "put", "r2", "fileInfo", "name", "b"),
            (5, 3, "delete_cell", "r1", "cf", "countCol", None),
            (6, 4, "put", "r1", "cf", "countCol", "-2"),
            (7, 5, "delete_row", "r3", None, None, None),
        ],
        "seq long, request_id long, op string, row_key string, family string, qualifier string, value string",
    )
    snapshot, refused, rejected = cells.apply_mutations(table, muts)
    assert rows_of(snapshot.collect()) == rows_of(replay(table.collect(), muts.collect()))
    assert rows_of(snapshot.collect()) == rows_of(
        [("r1", "cf", "countCol", "-2"), ("r1", "fileInfo", "name", "a"), ("r2", "cf", "unDeleteCol", "keep"),
         ("r2", "fileInfo", "name", "b")]
    )
    assert [r.request_id for r in refused.collect()] == [2]
    assert [r.seq for r in rejected.collect()] == [2]


def test_accumulate_and_guarded_delete(spark, tables):
    table = cells._cells(spark, tables)
    muts = cells._mutations(spark, tables)
    puts = muts.where("op = 'put'")
    snapshot, _ = cells.accumulate(table, puts)
    assert rows_of(snapshot.collect()) == rows_of(replay(table.collect(), puts.collect()))
    deletes = muts.where("op <> 'put'")
    kept, _ = cells.guarded_delete(table, muts)
    assert rows_of(kept.collect()) == rows_of(replay(table.collect(), deletes.collect()))


def test_scan_with_equal_bounds_reads_the_row(spark, tables):
    table = cells._cells(spark, tables)
    one = cells.scan(table, "row-hot-1", "row-hot-1").collect()
    assert one and {r.row_key for r in one} == {"row-hot-1"}
    assert cells.scan(table).count() == table.count()


def test_counters_of_any_length_add_up_exactly(spark):
    # Made-up counters; several exceed the 38 digits of Spark's decimals.
    stored = {"a": "9" * 40, "b": "-" + "7" * 55, "c": "007", "d": "abc", "e": "1" + "0" * 54, "f": "5", "g": "-3"}
    puts = {"a": ["5"], "b": ["8" * 40, "-1"], "d": ["4"], "e": ["-1"], "f": ["-12"], "g": ["3"], "h": ["1" * 40]}
    table = spark.createDataFrame([(k, *COUNTER, v) for k, v in stored.items()], "row_key string, family string, qualifier string, value string")
    rows = [(n, n, "put", k, *COUNTER, v) for n, (k, v) in enumerate((k, v) for k, vs in puts.items() for v in vs)]
    log = spark.createDataFrame(rows, "seq long, request_id long, op string, row_key string, family string, qualifier string, value string")
    expected = {k: str((int(stored[k]) if _is_int(stored.get(k)) else 0) + sum(map(int, puts[k]))) if k in puts else stored[k] for k in stored | puts}
    for snapshot in (cells.accumulate(table, log)[0], cells.apply_mutations(table, log)[0]):
        assert {r.row_key: r.value for r in snapshot.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regions_are_even_whole_and_sorted(spark, data_root, folder):
    table = spark.read.parquet(os.path.join(data_root, folder, "table_cells.parquet")).select(*cells.CELL_COLUMNS)
    rows = {}
    for r in table.collect():
        rows.setdefault(r.row_key.encode(), []).append(r)
    sizes = {k: sum(len((x or "").encode()) for r in found for x in r) for k, found in rows.items()}
    regions = cells.bulk_regions(table)
    path = run_dir(spark, "regions-test")
    cells.write_regions(table, regions, path)
    found = sorted(regions.collect())
    assert [r.region for r in found] == list(range(1, len(found) + 1)) and 8 < len(found) <= 16
    for r in found:
        inside = [k for k in rows if r.first_key.encode() <= k <= r.last_key.encode()]
        assert (r.rows, r.cells, r.bytes) == (len(inside), sum(len(rows[k]) for k in inside), sum(sizes[k] for k in inside))
        assert r.bytes <= 1.1 * sum(sizes.values()) / 16 + max(sizes.values())
        for part in sorted(glob.glob(os.path.join(path, f"region={r.region}", "*.parquet"))):
            written = [tuple(x.encode() for x in c) for c in zip(*pq.read_table(part, columns=cells.CELL).to_pydict().values())]
            assert written == sorted(written) and {w[0] for w in written} <= set(inside)
    assert sum(r.rows for r in found) == len(rows) and spark.read.parquet(path).count() == table.count()


def test_an_empty_table_has_no_regions(spark):
    assert cells.bulk_regions(spark.createDataFrame([], "row_key string, family string, qualifier string, value string")).collect() == []
