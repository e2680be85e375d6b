"""Listing, moving and deleting files on any file system that Spark can read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import SparkSession

MOVES_AT_ONCE = 32  # a move is one short wait for the file system


class Folders:
    """The folders of a Hadoop file system, which every path of Spark can name."""

    def __init__(self, spark: SparkSession):
        self._jvm, self._conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        found = self._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self._conf), found

    def matching(self, pattern: str) -> Iterator[tuple[str, datetime]]:
        """Paths that match a pattern, with their time of last change, in order."""
        fs, path = self._at(pattern)
        for found in sorted(fs.globStatus(path) or [], key=lambda f: f.getPath().toString()):
            yield found.getPath().toString(), datetime.fromtimestamp(found.getModificationTime() / 1000, timezone.utc)

    def move(self, source: str, target: str) -> None:
        fs, path = self._at(source)
        to = self._at(target)[1]
        fs.mkdirs(to.getParent())
        if not fs.rename(path, to):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Moves many paths, several at a time. After an error no further move begins, and it is raised."""
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            for _ in pool.map(lambda move: self.move(*move), moves):
                pass

    def delete(self, path: str) -> None:
        fs, at = self._at(path)
        fs.delete(at, True)
