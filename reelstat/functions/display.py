"""Display text for headline numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(value: Column) -> Column:
    """Whole number with a comma between groups of three digits, e.g. 12,345."""
    return F.format_number(value, 0)
