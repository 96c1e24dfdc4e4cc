"""Null-handling predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this allows per-column predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def null_safe_isin(column: str, values: Sequence) -> Column:
    """Test membership in ``values``, which may include ``None``. Never returns null, so it is safe to negate."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    return (
        F.col(column).isNull() | in_values
        if None in values
        else F.col(column).isNotNull() & in_values
    )
