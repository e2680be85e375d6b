"""Finds benchmark items in documents, up to a few edits.

An item of n characters may occur with k edits (insertions, deletions,
substitutions), k being a fixed share of n. Cut the item into k + 1 pieces: k
edits cannot touch them all, so every occurrence holds at least one piece
unchanged. An automaton finds all pieces in one pass over the text, and only
around these hits Myers' bit-parallel algorithm computes the edit distance.

Documents and items are compared in lower case with white space collapsed.
Short items occur in edited form by chance, so they must match exactly and as
whole words.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.text import struct_udf, with_fields
from kiln.operators.joins import stored
from kiln.session import read_table

ERROR_RATE = 0.05
SHORT = 24  # characters; shorter items are found as whole words only
BLOCK = 20_000  # items per automaton

MATCHES = "array<struct<item_id:long,distance:int,start:int,end:int>>"


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """Cuts an item into errors + 1 pieces of nearly equal length, each with its position."""
    bounds = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:])]


def nearest(item: str, masks: dict[str, int], text: str, errors: int) -> tuple[int, int] | None:
    """The smallest edit distance of the item to any part of the text, and where that part ends.

    None if it exceeds ``errors``. Myers' algorithm: one column of the distance
    matrix is held as two bit vectors of vertical differences.
    """
    full, high = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = None
    for end, character in enumerate(text, 1):
        same = masks.get(character, 0)
        zero = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(zero | up)), up & zero
        if rise & high:
            distance += 1
        elif fall & high:
            distance -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(zero | rise)), rise & zero
        if distance <= errors and (best is None or distance < best[0]):
            best = (distance, end)
    return best


class Searcher:
    """Finds every item of one block in a text."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, places = [], {}
        for item_id, item in items:
            errors = int(len(item) * error_rate) if len(item) >= SHORT else 0
            masks: dict[str, int] = {}
            for k, character in enumerate(item):
                masks[character] = masks.get(character, 0) | 1 << k
            for at, piece in pieces(item, errors):
                places.setdefault(piece, []).append((len(self.items), at))
            self.items.append((item_id, item, masks, errors))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        if places:
            self.automaton.make_automaton()

    def search(self, text: str) -> list[dict]:
        """The best match of every item that occurs: its distance and its place in the normalised text."""
        starts: dict[int, set[int]] = {}
        if self.items:
            for last, (length, where) in self.automaton.iter(text):
                for item, at in where:
                    starts.setdefault(item, set()).add(last + 1 - length - at)
        found = []
        for item, begins in starts.items():
            item_id, content, masks, errors = self.items[item]
            if len(content) < SHORT:
                begins = {b for b in begins if not (text[:b][-1:].isalnum() or text[b + len(content) :][:1].isalnum())}
            best, until = None, -1
            for begin in sorted(begins):
                if begin + len(content) + errors <= until:
                    continue  # inside a stretch that has been verified
                low, until = max(0, begin - errors), begin + len(content) + 2 * errors
                hit = nearest(content, masks, text[low:until], errors)
                if hit and (best is None or hit[0] < best[0]):
                    best = (hit[0], low + hit[1])
            if best:
                found.append({"item_id": item_id, "distance": best[0], "start": max(0, best[1] - len(content)), "end": best[1]})
        return sorted(found, key=lambda m: m["item_id"])


def find_items(df: DataFrame, benchmark: DataFrame, text: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """Adds ``matches``: the benchmark items found in each row's text, ordered by item.

    ``benchmark`` has columns item_id and text and is searched for in blocks of
    ``BLOCK`` items. Each block takes a pass of its own, and its matches are
    stored before the next, so tasks hold one automaton at a time. Null and
    empty items are left out; of equal items each is reported. Null and empty
    texts match nothing. An input column ``matches`` is replaced.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(df: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        made: list[Searcher] = []

        def work(column: pa.Array) -> list[pa.Array]:
            if not made:
                made.append(Searcher(items, error_rate))
            return [pa.array([made[0].search(normalise(t)) for t in column.to_pylist()], kind)]

        return with_fields(df, struct_udf({"_found": MATCHES}, work)(F.col(f"`{text}`")), ["_found"])

    searched = df
    names, block = [], []
    for row in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        if item := normalise(row.text):
            if len(block) == BLOCK:
                names.append(f"_found_{len(names)}")
                searched, block = stored(search(searched, block).withColumnRenamed("_found", names[-1]), "benchmark-matches"), []
            block.append((int(row.item_id), item))
    found = search(searched, block)
    matches = F.array_sort(F.concat("_found", *names))
    return found.select(*[F.col(f"`{c}`") for c in df.columns if c != "matches"], matches.alias("matches"))


def leaks_job(spark, tables: str) -> DataFrame:
    """Every benchmark item that a document holds, with its edit distance and its place in the normalised text."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_items(documents, read_table(spark, tables, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
