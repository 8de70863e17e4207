"""Near-duplicate embeddings by random-hyperplane hashing.

Each table hashes a vector to the signs of its products with random
hyperplanes; vectors at a small angle agree in all signs of at least one table
almost surely. Larger tables of vectors get more hyperplanes, so that few unlike
vectors meet, and then more hash tables, so that near ones still do. Vectors that
meet are compared by exact cosine in double precision, and connected components
give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.arrow_rows import sorted_groups, vectors
from reelstat.llm.components import connected_components
from reelstat.llm.groups import grouped_in_tasks, in_block_pairs, spanning_links
from reelstat.llm.scratch import Scratch
from reelstat.llm.vectors import has_direction
from reelstat.sources.tables import read_table

MIN_COSINE = 0.93
#: The share of pairs at the threshold that may meet in no table; closer pairs miss each other less often still.
MISSED = 0.002
BLOCK_ROWS = 1024
SEED = 20


def hash_sizes(rows: int, min_cosine: float) -> tuple[int, int]:
    """How many tables, and hyperplanes in each, find near pairs among ``rows`` vectors.

    There are about as many signatures as vectors, so most vectors without near ones meet nobody.
    Two vectors at an angle a are on one side of a hyperplane with probability 1 - a / pi.
    """
    planes = min(30, max(6, ceil(log2(max(rows, 1)))))
    agree = (1 - acos(min_cosine) / pi) ** planes
    return (ceil(log(MISSED) / log(1 - agree)) if agree < 1 else 1), planes


@lru_cache(maxsize=8)
def _hyperplanes(size: int, count: int) -> np.ndarray:
    return np.random.default_rng([SEED, size]).standard_normal((size, count))


def _signatures(matrix: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """One integer of ``planes`` sign bits for each vector and table."""
    signs = (matrix @ _hyperplanes(matrix.shape[1], tables * planes) > 0).reshape(len(matrix), tables, planes)
    return signs @ (1 << np.arange(planes))


def _signed(classes: DataFrame, tables: int, planes: int) -> DataFrame:
    """``vec_id, signs`` for rows of ``vec_id, embedding``; lengths may differ between rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                signs = _signatures(vectors(pa.chunked_array([part.column("embedding")])), tables, planes).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(signs) + 1, dtype=np.int32) * tables), pa.array(signs.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), lists], ["vec_id", "signs"])

    return classes.select("vec_id", "embedding").mapInArrow(run, "vec_id long, signs array<int>")


def _links_in_group(group: pa.Table, min_cosine: float) -> Iterator[tuple[list, list, list]]:
    """Columns ``a, b, links``: how many vectors each one is linked with, then links that span the sets.

    A pair that already met in an earlier table counts there, so each linked
    pair is counted exactly once.
    """
    ids, weights = group.column("vec_id").to_numpy(), group.column("size").to_numpy()
    table, block = group.column("table")[0].as_py(), group.column("block").to_numpy()
    matrix = vectors(group.column("embedding"))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    ones, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
    one, other = np.nonzero(matrix[ones] @ matrix[others].T >= min_cosine)
    one, other = ones[one], others[other]
    keep = one < other if low == high else np.ones(len(one), bool)
    signs = vectors(group.column("signs"))
    for earlier in range(table):
        keep[keep] = signs[one[keep], earlier] != signs[other[keep], earlier]
    one, other = one[keep], other[keep]
    if not len(one):
        return
    links = np.bincount(one, weights[other], len(ids)) + np.bincount(other, weights[one], len(ids))
    linked = np.flatnonzero(links)
    yield ids[linked].tolist(), [None] * len(linked), links[linked].astype(int).tolist()
    place = np.searchsorted(linked, np.stack([one, other]))
    near = np.zeros((len(linked), len(linked)), bool)
    near[place[0], place[1]] = near[place[1], place[0]] = True
    one, other = spanning_links(len(linked), lambda at, rest: near[at, rest])
    yield ids[linked[one]].tolist(), ids[linked[other]].tolist(), [0] * len(one)


def near_vectors(table: DataFrame, scratch: Scratch, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id, embedding, label``.

    Vectors of one label link when their cosine is at least ``min_cosine``.
    Rows without a label, and vectors that are null, empty, zero or have null
    or non-finite components, link with nothing and are their own component.
    Equal vectors of a label are collapsed before hashing and counted back in.
    Further columns are not read.
    """
    table = table.select("vec_id", "embedding", "label")
    comparable = table.where(has_direction("embedding") & F.col("label").isNotNull())
    classes = scratch.store(
        comparable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("size")), "classes"
    )
    signed = scratch.store(_signed(classes, *hash_sizes(classes.count(), min_cosine)).join(classes, "vec_id"), "signed")
    keyed = signed.select("vec_id", "label", F.size("embedding").alias("width"), F.posexplode("signs").alias("table", "sign"))
    keyed = keyed.select("vec_id", "table", F.xxhash64("label", "width", "table", "sign").alias("key"))
    units = in_block_pairs(keyed, "key", F.col("vec_id"), BLOCK_ROWS).hint("merge").join(
        signed.select("vec_id", "embedding", "size", "signs"), "vec_id"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])
        for group in sorted_groups(batches, ["key", "low", "high"]):
            for columns in _links_in_group(group, min_cosine):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], schema=types)

    found = scratch.store(grouped_in_tasks(units, ["key", "low", "high"]).mapInArrow(run, "a long, b long, links long"), "found")
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b"), scratch)
    known = (
        classes.join(counts, F.col("vec_id") == F.col("a"), "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select(
            "label",
            "embedding",
            (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    return comparable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id").unionByName(
        table.where(~has_direction("embedding") | F.col("label").isNull()).select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
        )
    )


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and keep decision for every embedding: the smallest id of a group stays."""
    groups = near_vectors(read_table(spark, tables_dir, "embeddings"), Scratch(spark, "embedding-dedup"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
