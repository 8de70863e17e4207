"""Which embedding vectors can be compared by angle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_direction(vector: str) -> Column:
    """True for vectors whose components are all present and finite, and not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))
