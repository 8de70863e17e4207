"""Keep one row per key: the greatest row by an ordered list of columns.

``max(struct(order..., payload...))`` picks the winner in a single
aggregation with map-side partial aggregation, so a hot key is reduced on
every mapper before the shuffle and no group is ever collected into one task.
Spark orders structs field by field with a null field below any value and
strings as binary text, which is the tie-break rule the model needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    The output has ``keys`` followed by ``order`` and ``payload`` columns
    (each once, in that order). Rows tied on every ``order`` column are
    resolved by ``payload`` as well, so the result never depends on input
    order.
    """
    carried = list(dict.fromkeys([*order, *payload]))
    best = F.max(F.struct(*[F.col(c) for c in carried])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carried])
