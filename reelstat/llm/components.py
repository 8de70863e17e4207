"""Distributed connected components over a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every linked node: the smallest node it can reach.

    ``links`` has the integer columns ``a`` and ``b``. Each round hangs the
    larger neighbours of every node below its smallest neighbour, then the
    smaller ones too, which turns each component into a star within a few
    rounds. All steps are joins and minimum aggregates, so a node with very
    many neighbours is reduced before the shuffle and split in the join. Each
    round's links are written to the shared folder, which also cuts lineage.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower"))
    pairs = scratch.store(pairs.where("node <> lower").distinct(), "links-0")
    before = None
    for number in count(1):
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "lower"))).first()
        if state[0] == 0 or state == before:
            return pairs.withColumnRenamed("lower", "component").unionByName(
                pairs.select(F.col("lower").alias("node"), F.col("lower").alias("component")).distinct()
            )
        before = state
        both = pairs.select("node", F.col("lower").alias("other")).unionByName(
            pairs.select(F.col("lower").alias("node"), F.col("node").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        raised = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("lower")).distinct()
        least = raised.groupBy("node").agg(F.min("lower").alias("least"))
        moved = raised.join(least, "node").where("lower > least").select(F.col("lower").alias("node"), F.col("least").alias("lower"))
        pairs = scratch.store(moved.unionByName(least.withColumnRenamed("least", "lower")).distinct(), f"links-{number}")
