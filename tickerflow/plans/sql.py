"""Fragments shared by the SQL statements that describe the jobs' results."""

from __future__ import annotations


def nan_as_null(column: str) -> str:
    """The float ``column`` with NaN as NULL.

    Written as "finite or infinite", which is exactly "not NaN", because NaN
    values with the sign bit set are not recognised by every engine's isnan.
    """
    return f"CASE WHEN isfinite({column}) OR isinf({column}) THEN {column} END"
