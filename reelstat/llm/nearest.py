"""Approximate nearest neighbours by multi-probe p-stable hashing.

Each table projects unit vectors on Gaussian directions, shifts the results at
random and cuts them into bins; the bins of all directions name a bucket. A
query visits its own bucket and neighbouring ones in the order of the estimated
probability that a near vector fell there. What the tables find is ranked by
exact cosine on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.arrow_rows import sorted_groups, vectors
from reelstat.llm.groups import grouped_in_tasks
from reelstat.llm.scratch import Scratch
from reelstat.llm.vectors import has_direction
from reelstat.sources.tables import read_table

TABLES = 6
DIRECTIONS = 6
BIN_WIDTH = 2.0
PROBES = 60
#: Distance between unit vectors at which probes are estimated (a cosine of about 0.45).
NEAR = 1.05
BLOCK_ROWS = 4096
QUERY_EVERY = 50
SEED = 6


@lru_cache(maxsize=8)
def _hashing(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([SEED, size])
    return rng.standard_normal((size, TABLES * DIRECTIONS)), rng.uniform(0, BIN_WIDTH, TABLES * DIRECTIONS)


def _bins(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin numbers and the distance from each bin's lower edge, as rows x tables x directions."""
    directions, shifts = _hashing(matrix.shape[1])
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    places = (unit @ directions + shifts).reshape(len(matrix), TABLES, DIRECTIONS)
    numbers = np.floor(places / BIN_WIDTH)
    return numbers.astype(np.int64), places - numbers * BIN_WIDTH


def _bucket(numbers: np.ndarray, size: int) -> np.ndarray:
    """Table number, vector length and bins as one integer for each table (the axis before the last)."""
    tables = np.arange(TABLES).reshape((-1,) + (1,) * (numbers.ndim - 3))
    code = np.broadcast_to(tables + TABLES * size, numbers.shape[:-1]).astype(np.int64)
    for direction in range(DIRECTIONS):
        code = code * 31 + numbers[..., direction] + 15
    return code


def _own_buckets(matrix: np.ndarray) -> np.ndarray:
    return _bucket(_bins(matrix)[0], matrix.shape[1])


def _probed_buckets(matrix: np.ndarray) -> np.ndarray:
    """The buckets to visit in every table, by estimated success."""
    numbers, inside = _bins(matrix)
    moves = np.array(list(product((-1, 0, 1), repeat=DIRECTIONS)))
    below = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))
    edges = [below((bound * BIN_WIDTH - inside) / NEAR) for bound in (-1, 0, 1, 2)]
    chances = np.log(np.maximum(np.diff(np.stack(edges, -1)), 1e-12))
    success = sum(chances[:, :, direction, moves[:, direction] + 1] for direction in range(DIRECTIONS))
    best = np.argsort(-success, axis=-1)[..., :PROBES]
    return _bucket(numbers[:, :, None, :] + moves[best], matrix.shape[1]).reshape(len(matrix), -1)


def _with_buckets(rows: DataFrame, probe: bool) -> DataFrame:
    """``vec_id, embedding, key`` with a row for each bucket."""
    slice_rows = 256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for start in range(0, same.num_rows, slice_rows):
                    part = same.slice(start, slice_rows)
                    matrix = vectors(pa.chunked_array([part.column("embedding")]))
                    keys = (_probed_buckets if probe else _own_buckets)(matrix)
                    offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
                    yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("embedding"), lists], ["vec_id", "embedding", "keys"])

    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id long, embedding {kind}, keys array<long>").select("vec_id", "embedding", F.explode("keys").alias("key"))


def _best_in_buckets(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: each query's k best in every bucket that it shares with members.

    Both sides of a bucket are dealt into blocks, and each pair of blocks is
    compared on its own, so a hot bucket is spread over many tasks.
    """
    blocks = lambda rows, name: rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    sizes = blocks(members, "member_blocks").join(blocks(queries, "query_blocks"), "key")

    def dealt(rows: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        placed = rows.join(sizes, "key").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        return placed.select("key", "member_block", "query_block", F.lit(is_query).alias("is_query"), "vec_id", "embedding")

    rows = dealt(members, "member_block", "query_block", False).unionByName(dealt(queries, "query_block", "member_block", True))
    keys = ["key", "member_block", "query_block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            asks = group.column("is_query").to_numpy()
            ids, matrix = group.column("vec_id").to_numpy(), vectors(group.column("embedding"))
            lengths = np.sqrt((matrix * matrix).sum(axis=1))
            there = np.flatnonzero(~asks)
            for start in range(0, asks.sum(), 256):
                part = np.flatnonzero(asks)[start : start + 256]
                rough = matrix[part] @ matrix[there].T / lengths[part][:, None] / lengths[there]
                rough[ids[part][:, None] == ids[there]] = -np.inf
                kth = np.partition(rough, -min(k, len(there)), axis=1)[:, -min(k, len(there))]
                one, other = np.nonzero((rough >= kth[:, None] - 1e-9) & (rough > -np.inf))
                one, other = part[one], there[other]
                score = (matrix[one] * matrix[other]).sum(axis=1) / (lengths[one] * lengths[other])
                yield pa.RecordBatch.from_arrays([pa.array(ids[one]), pa.array(ids[other]), pa.array(score)], ["query_id", "vec_id", "score"])

    return grouped_in_tasks(rows, keys).mapInArrow(run, "query_id long, vec_id long, score double")


def nearest(table: DataFrame, queries: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k nearest rows by cosine, itself left out.

    Ties go to the smaller vec_id. Vectors that are null, empty, zero or have
    null or non-finite components take no part on either side, nor do vectors
    of another length than the query's. Of equal vectors only the k + 1
    smallest ids are indexed, as no other can be among a query's k nearest. A
    query that finds fewer than k in its buckets is compared with all rows in
    blocks, so small tables give every candidate. Further columns are not read.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    members = (
        table.where(has_direction("embedding")).select("vec_id", "embedding").withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
    )
    members = scratch.store(members.drop("copy"), "members")
    queries = queries.where(has_direction("embedding")).select("vec_id", "embedding")
    found = scratch.store(_best_in_buckets(_with_buckets(members, False), _with_buckets(queries, True), k).distinct(), "found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = scratch.store(queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"), "short")
    if not short.isEmpty():
        blocks = members.count() // BLOCK_ROWS + 1
        width = F.size("embedding").cast("long") * blocks
        rest = _best_in_buckets(
            members.withColumn("key", width + F.pmod(F.xxhash64("vec_id"), F.lit(blocks))),
            short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("key", width + F.col("block")).drop("block"),
            k,
        )
        found = found.unionByName(rest).distinct()
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The nearest neighbours, among all embeddings, of every fiftieth one."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest(table, table.where(F.col("vec_id") % QUERY_EVERY == 0), k, Scratch(spark, "nearest"))
