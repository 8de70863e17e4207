"""Comparing the rows of a group with each other when some groups are huge.

Rows of a group are dealt into blocks of bounded size and every pair of blocks
becomes a unit of work of its own, so no task holds a whole hot group and no
pair of rows is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, key: str, spread: Column, block_rows: int) -> DataFrame:
    """Rows of groups with company, once for each pair of blocks they take part in.

    Adds ``block`` (the row's own), ``low`` and ``high``: rows that agree in
    ``key, low, high`` are compared together. ``spread`` is an integer that
    tells rows of a group apart. Rows alone in their group are left out, having
    nothing to be compared with. Group sizes are counted with partial sums, and
    the join back splits hot keys. It is always a merge join: where ``rows`` were
    exploded, Spark takes them for as small as what they came from, and would
    collect them for a broadcast.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block_rows).cast("int")
    return (
        rows.hint("merge").join(sizes, key)
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(spread), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_size", "_blocks", "_other")
    )


def grouped_in_tasks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of equal keys side by side in one task."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that join rows 0 to size - 1 into the same sets as all their links would.

    ``near(row, others)`` tells which of the others link to the row. Each set
    of n rows gives n - 1 links.
    """
    one, other, left = [], [], np.arange(size)
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            hit = near(at, left)
            if hit.any():
                found, left = left[hit].tolist(), left[~hit]
                one += [at] * len(found)
                other += found
                reached += found
    return one, other
