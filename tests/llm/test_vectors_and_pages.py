"""Vector operators against brute force, and page extraction on hand-written pages."""

import numpy as np
from pyspark.sql import functions as F

from reelstat.llm import embedding_dedup, nearest
from reelstat.llm.scratch import Scratch

SCHEMA = "vec_id long, embedding array<float>, label int, size int, key string"


def vectors(spark):
    """Random vectors with near and exact copies, and odd ones that cannot be compared."""
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((300, 16)).astype(np.float32)
    rows[100:160] = rows[5] + 0.05 * rng.standard_normal((60, 16))
    rows[200:230] = rows[7]
    table = [(number, row.tolist(), number % 2 if number < 200 else 1, 0, "x") for number, row in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    table += [(1000 + number, row, 1, 0, "x") for number, row in enumerate(odd)] + [(1010, rows[7].tolist(), None, 0, "x")]
    return spark.createDataFrame(table, SCHEMA), rows.astype(float)


def test_near_vectors_equal_brute_force(spark):
    table, rows = vectors(spark)
    got = {row["vec_id"]: row for row in embedding_dedup.near_vectors(table, Scratch(spark, "test")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    label = np.where(np.arange(300) < 200, np.arange(300) % 2, 1)
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(300)
    for _ in range(300):
        group = np.array([group[row].min() for row in links])
    assert [got[number]["n_links"] for number in range(300)] == (links.sum(axis=1) - 1).tolist()
    assert [got[number]["component_id"] for number in range(300)] == group.tolist()
    assert all(got[number]["n_links"] == 0 and got[number]["component_id"] == number for number in got if number >= 1000)


def test_hashing_grows_with_the_table():
    # Pairs at the threshold that meet in some table, and unlike vectors met in all tables together, by random trials.
    rng = np.random.default_rng(2)
    one = rng.standard_normal((4000, 16))
    one /= np.linalg.norm(one, axis=1)[:, None]
    away = rng.standard_normal((4000, 16))
    away -= (away * one).sum(axis=1)[:, None] * one
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * away / np.linalg.norm(away, axis=1)[:, None]
    shares = []
    for rows in (10**3, 10**5, 10**7):
        sizes = embedding_dedup.hash_sizes(rows, 0.93)
        signs = [embedding_dedup._signatures(matrix, *sizes) for matrix in (one, near)]
        assert (signs[0] == signs[1]).any(axis=1).mean() > 0.99
        shares.append(sizes[0] / 2 ** sizes[1])
    assert shares[0] > 20 * shares[1] > 400 * shares[2]
    assert embedding_dedup.hash_sizes(0, 1.0)[0] == 1


def test_nearest_find_almost_all_neighbours(spark):
    table, rows = vectors(spark)
    found = nearest.nearest(table, table.where("vec_id % 10 = 0"), 5, Scratch(spark, "test")).collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    unit, ids = np.vstack([unit, unit[7]]), np.array([*range(300), 1010])
    hits, queries = 0, [*range(0, 300, 10), 1010]
    for query in queries:
        cosines = (unit @ unit[ids == query][0]).round(12)
        cosines[ids == query] = -2
        best = ids[np.lexsort((ids, -cosines))[:5]].tolist()
        mine = sorted((row for row in found if row["query_id"] == query), key=lambda row: row["rank"])
        assert [row["rank"] for row in mine] == [1, 2, 3, 4, 5]
        hits += len({row["vec_id"] for row in mine} & set(best))
    assert hits >= 0.95 * 5 * len(queries)


def test_small_tables_give_every_candidate(spark):
    table, _ = vectors(spark)
    few = table.where("vec_id < 4")
    found = nearest.nearest(few, few, 5, Scratch(spark, "test")).collect()
    assert {(row["query_id"], row["vec_id"]) for row in found} == {(a, b) for a in range(4) for b in range(4) if a != b}
    assert nearest.nearest(few.where(F.lit(False)), few.where(F.lit(False)), 5, Scratch(spark, "test")).count() == 0
