"""String expressions shared by the jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(c, sep: str, exact_empty: bool = True) -> Column:
    """Split on a one-character separator the way ``String.split`` does in the JVM.

    Trailing empty pieces are dropped, interior ones kept; an empty string gives
    one empty piece and, with ``exact_empty``, a string made only of separators
    gives none (without it, one empty piece). Spark's ``split`` keeps trailing
    empties, so trailing separators are trimmed first. The expression stays
    cheap (no regular expression) because the optimizer may copy it into
    pushed-down filters.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    pieces = F.split(trimmed, re.escape(sep), -1)
    if not exact_empty:
        return pieces
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(pieces)


def words(c, exact_empty: bool = True) -> Column:
    """Tokens of a line split on single spaces, trailing empties dropped."""
    return split_dropping_trailing(c, " ", exact_empty)


def utf8_text(c) -> Column:
    """Binary to text, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))
