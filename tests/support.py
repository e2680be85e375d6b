"""Helpers that tests of several modules share."""


def _norm(v, digits=9):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(rows, digits: int = 9) -> list:
    """Rows as a sorted list of plain tuples, for multiset comparison; numbers in columns are rounded."""
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)
