"""Column helpers for plans whose later filters test derived values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add derived columns that are evaluated exactly once per row.

    A filter on a derived column is normally pushed below the projection that
    defines it, with the expression copied into the filter; a chain of such
    filters over an expensive parse then repeats the parse many times per row.
    Producing the columns from a one-element ``inline`` makes them generator
    output, which filters cannot be pushed beneath, so each expression runs once.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in cols.items()]))
    return df.select("*", F.inline(packed))
