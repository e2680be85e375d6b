"""The collection cycle, also when it stops half-way. The log lines are made up for the test."""

import os
import threading
from datetime import datetime, timezone

import pytest

from kiln.plans import collection
from kiln.session import run_dir

AS_OF = datetime(2024, 3, 8, tzinfo=timezone.utc)
FILES = {  # file: (hour of its last change on 7 March 2024, lines)
    ("web1", "access.log.2024-03-06-22"): ("2024-03-06T23:59:59", ["a", "b", "b"]),
    ("web1", "access.log.2024-03-06-23"): ("2024-03-07T00:00:00", ["c"]),
    ("web2", "access.log.2024-03-07-09"): ("2024-03-07T10:05:00", ["d", "d"]),
    ("web2", "access.log"): ("2024-03-07T12:00:00", ["e"]),
}
EXPECTED = {
    ("web1/access.log.2024-03-06-22", "deleted", "2024-03-06", "2024-03-06-23", 3),
    ("web1/access.log.2024-03-06-23", "backup", "2024-03-07", "2024-03-07-00", 1),
    ("web2/access.log.2024-03-07-09", "backup", "2024-03-07", "2024-03-07-10", 2),
    ("web2/access.log", "live", None, None, 0),
}


@pytest.fixture()
def folders(spark):
    base = run_dir(spark, "collection-test")
    for (server, file), (changed, lines) in FILES.items():
        path = os.path.join(base, "logs", f"server={server}", f"file={file}")
        spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string").coalesce(1).write.parquet(path)
        at = datetime.fromisoformat(changed).replace(tzinfo=timezone.utc).timestamp()
        for part in os.listdir(path):
            os.utime(os.path.join(path, part), (at, at))
    return os.path.join(base, "logs"), os.path.join(base, "out")


def test_a_whole_cycle(spark, folders):
    root, out = folders
    assert {tuple(r) for r in collection.collection_cycle(spark, root, out, AS_OF).collect()} == EXPECTED
    assert sorted(os.listdir(os.path.join(root, "server=web2"))) == ["file=access.log"]
    assert sorted(os.listdir(os.path.join(out, "backups"))) == ["2024-03-07-00", "2024-03-07-10"]
    assert {tuple(r) for r in collection.collection_cycle(spark, root, out, AS_OF).collect()} == EXPECTED


def test_a_stop_neither_repeats_nor_loses_lines(spark, folders, monkeypatch):
    root, out = folders
    moved = []

    def stops(self, source, target):
        if moved:
            raise OSError("stopped")
        moved.append(source)
        move(self, source, target)

    move = collection.Folders.move
    monkeypatch.setattr(collection.Folders, "move", stops)
    with pytest.raises(OSError, match="stopped"):
        collection.collection_cycle(spark, root, out, AS_OF)
    monkeypatch.undo()
    found = {r.log_file: r for r in collection.collection_cycle(spark, root, out, AS_OF).collect()}
    assert {f: r.stored_lines for f, r in found.items()} == {e[0]: e[4] for e in EXPECTED}
    # The first run made this folder, so the second one leaves it to its owner and names it.
    assert [os.path.basename(p) for p in collection.expired(spark, out, AS_OF)] == ["2024-03-06-23"]


def test_originals_move_at_the_same_time(spark, folders, monkeypatch):
    root, out = folders
    together = threading.Barrier(3, timeout=20)  # each of the three rotated files waits for the others

    def waits(self, source, target):
        together.wait()
        move(self, source, target)

    move = collection.Folders.move
    monkeypatch.setattr(collection.Folders, "move", waits)
    assert {tuple(r) for r in collection.collection_cycle(spark, root, out, AS_OF).collect()} == EXPECTED


def test_a_name_used_again_in_another_hour_keeps_both_files(spark, folders):
    root, out = folders
    collection.collection_cycle(spark, root, out, AS_OF)
    path = os.path.join(root, "server=web2", "file=access.log.2024-03-07-09")
    spark.createDataFrame([(1, "f")], "line_no bigint, line string").coalesce(1).write.parquet(path)
    at = datetime(2024, 3, 7, 15, tzinfo=timezone.utc).timestamp()
    for part in os.listdir(path):
        os.utime(os.path.join(path, part), (at, at))
    again = {tuple(r) for r in collection.collection_cycle(spark, root, out, AS_OF).collect()}
    assert again == EXPECTED | {("web2/access.log.2024-03-07-09", "backup", "2024-03-07", "2024-03-07-15", 1)}


def test_an_empty_source(spark):
    assert collection.collection_cycle(spark, run_dir(spark, "nothing"), run_dir(spark, "nothing"), AS_OF).collect() == []
