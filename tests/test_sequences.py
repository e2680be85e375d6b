"""Neighbours and as-of values across slices, against plain loops."""

import random
from datetime import datetime, timedelta

import pytest

from kiln.operators.sequences import highest_so_far, with_neighbour


@pytest.mark.parametrize("width", [1, 7, 1000])
@pytest.mark.parametrize("following", [False, True])
def test_neighbours_across_slices(spark, width, following):
    r = random.Random(1)
    rows = [(r.choice("abc"), n, r.choice(["x", None])) for n in r.sample(range(-50, 200), 90)]
    found = with_neighbour(spark.createDataFrame(rows, "k string, n long, v string"), ["k"], "n", ["n", "v"], "beside", width, following).collect()
    ordered = sorted(rows, key=lambda row: (row[0], row[1]), reverse=following)
    expected = {row: before[1:] if before and before[0] == row[0] else None for before, row in zip([None, *ordered], ordered)}
    assert {(r.k, r.n, r.v): r.beside and tuple(r.beside) for r in found} == expected


@pytest.mark.parametrize("seconds", [1, 60, 3600])
def test_highest_value_at_each_moment(spark, seconds):
    r = random.Random(2)
    start = datetime(2024, 3, 1)
    events = [(r.choice("ab"), start + timedelta(seconds=r.randrange(900)), n) for n in r.sample(range(500), 200)]
    moments = [(r.choice("abc"), start + timedelta(seconds=r.randrange(-5, 1200))) for _ in range(60)]
    frames = spark.createDataFrame(events, "k string, t timestamp, n long"), spark.createDataFrame(moments + moments[:9], "k string, t timestamp")
    found = highest_so_far(*frames, ["k"], "t", "n", "top", seconds).collect()
    expected = {(k, t): max((n for j, at, n in events if j == k and at <= t), default=None) for k, t in moments}
    assert len(found) == len(expected) and {(r.k, r.t): r.top for r in found} == expected
