"""Least-squares lines from sums that merge across tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slope(y: Column, x: Column) -> Column:
    """Slope of the straight line through the points (x, y), each weighing the same.

    An aggregate: tasks send a count, means and moments for each group. Null
    when all points have one x.
    """
    spread = F.regr_sxx(y, x)
    return F.when(F.max(x) > F.min(x), F.regr_sxy(y, x) / spread)
