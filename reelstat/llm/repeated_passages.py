"""Passages repeated across documents, found with a sparse suffix array.

A full suffix array has an entry for every position. Here only positions chosen
by content stay: of each window of consecutive word runs, the one with the
smallest hash. Two documents that share a long passage choose the same positions
in it, so their suffixes meet in the sorted order, where equal beginnings lie
side by side. Each suffix is compared with the first one that begins like it,
and the match is extended to the left and right, character by character.

Suffixes that begin alike may go on differently, and then two later ones can
share a passage that the first one lacks. What the first comparison leaves open
around a suffix is therefore compared once more, by its hashed word windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.arrow_rows import map_rows
from reelstat.llm.scratch import Scratch
from reelstat.sources.tables import read_table

#: Words that a repeated passage has at least.
MIN_WORDS = 50
#: Words by which suffixes are sorted, and the window in which one suffix stays.
#: Together they span MIN_WORDS, so every repeated passage keeps a suffix.
SORT_WORDS = 20
WINDOW = MIN_WORDS - SORT_WORDS + 1
#: Bits of the table that notes which documents have matches; a row holds 64 of them, so its size has a bound.
NOTED_BITS = 1 << 24
_FACTOR, _MIXER = 0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; they are separated by spaces and the control characters 9 to 13."""
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def kept_suffixes(text: str | None) -> np.ndarray:
    """A row for each kept suffix: hash of its first words, its start, and where its windows start and end.

    Every MIN_WORDS words in a row belong to the one suffix that they kept, and
    a copy of them keeps the same one.
    """
    codes = _codes(text or "")
    starts, ends = _word_bounds(codes)
    runs = len(starts) - SORT_WORDS + 1
    if len(starts) < MIN_WORDS:
        return np.zeros((4, 0), np.int64)
    # A word's hash weights its characters by powers of a factor, counted from its own start.
    powers, inverses = (np.multiply.accumulate(np.full(len(codes), x, np.uint64)) for x in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * powers, dtype=np.uint64)])
    words = (sums[ends] - sums[starts]) * inverses[starts]
    words ^= words >> np.uint64(32)
    words *= np.uint64(_MIXER)
    hashes = np.zeros(runs, np.uint64)
    for place in range(SORT_WORDS):
        hashes = hashes * np.uint64(_FACTOR) + words[place : place + runs]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(_MIXER)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    kept, first, count = np.unique(windows.argmin(axis=1) + np.arange(len(windows)), return_index=True, return_counts=True)
    left, right = starts[first], ends[first + count - 1 + MIN_WORDS - 1]
    return np.stack([hashes[kept].view(np.int64), starts[kept], left, right])


def sparse_suffixes(docs: DataFrame) -> DataFrame:
    """``doc_id, beginning, start, reach_left, reach_right`` of the kept suffixes of all documents."""
    names = ["doc_id", "beginning", "start", "reach_left", "reach_right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, rows = [], [], 0
            for number, (doc_id, text) in enumerate(zip(*batch.columns), 1):
                kept = kept_suffixes(text.as_py())
                ids.append(np.full(kept.shape[1], doc_id.as_py(), np.int64))
                found.append(kept)
                rows += kept.shape[1]
                if rows and (rows > 50_000 or number == batch.num_rows):
                    columns = [np.concatenate(ids), *np.concatenate(found, axis=1)]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if at < 2 else pa.int32()) for at, x in enumerate(columns)], names)
                    ids, found, rows = [], [], 0

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, beginning long, start int, reach_left int, reach_right int")


def equal_runs(one: str, other: str) -> list[tuple[int, int]]:
    """Runs of whole words, MIN_WORDS or more, in which two texts agree place by place."""
    size = min(len(one), len(other))
    mine, theirs = _codes(one)[:size], _codes(other)[:size]
    edges = np.flatnonzero(np.diff(mine == theirs, prepend=False, append=False))
    long = edges[1::2] - edges[::2] >= 2 * MIN_WORDS - 1
    if not long.any():
        return []
    # A word counts only where it is whole in both texts.
    whole = np.zeros((4, max(len(one), len(other)) + 1), bool)
    for row, bounds in enumerate([*_word_bounds(_codes(one)), *_word_bounds(_codes(other))]):
        whole[row, bounds] = True
    starts, ends = np.flatnonzero(whole[0] & whole[2]), np.flatnonzero(whole[1] & whole[3])
    runs = []
    for start, end in zip(edges[::2][long], edges[1::2][long]):
        inside = starts[np.searchsorted(starts, start) : np.searchsorted(starts, end)]
        closed = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, end, "right")]
        closed = closed[closed > inside[0]] if inside.size else closed[:0]
        if closed.size >= MIN_WORDS:
            runs.append((int(inside[0]), int(closed[-1])))
    return runs


def open_windows(text: str, runs: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Start, end and hash of every MIN_WORDS words in a row that lie in none of the runs."""
    starts, ends = _word_bounds(_codes(text))
    firsts, lasts = starts[: max(0, len(starts) - MIN_WORDS + 1)], ends[MIN_WORDS - 1 :]
    apart = np.ones(len(firsts), bool)
    for start, end in runs:
        apart &= (firsts < start) | (lasts > end)
    for start, end in zip(firsts[apart].tolist(), lasts[apart].tolist()):
        yield start, end, xxhash.xxh64_intdigest(text[start:end].encode()) - (1 << 63)


def _joined(spans: DataFrame, keys: list[str], start: str, end: str, *more: Column) -> DataFrame:
    """Spans that overlap or touch as one; ``keys`` name the document, so that no group outgrows a text."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    apart = F.col(start) > F.coalesce(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (
        spans.withColumn("_apart", apart.cast("int"))
        .withColumn("_span", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_span")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *more)
        .drop("_span")
    )


def _apart_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents whose ``doc_id`` is in ``ids``, with a few others, and all the rest, told apart without a shuffle of texts.

    Every id sets one bit of a table that all tasks get. Ids that share a bit
    make the first part larger, never smaller.
    """
    word = F.expr(f"shiftright(pmod(xxhash64(doc_id), {NOTED_BITS}L), 6)")
    place = F.expr("cast(pmod(xxhash64(doc_id), 64L) as int)")
    noted = ids.select(word.alias("_word"), place.alias("_place")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_bits"))
    found = (word == F.col("_word")) & (F.getbit("_bits", place) == 1)
    return docs.join(F.broadcast(noted), found, "left_semi"), docs.join(F.broadcast(noted), found, "left_anti")


def repeated_passages(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, start, end, first_doc_id``: passages that a document with a smaller id has too.

    Positions count characters from 0, ``end`` is exclusive, and overlapping
    passages are joined. What repeats only within one document stays out, as do
    null texts and texts of fewer than MIN_WORDS words. Other columns than
    ``doc_id`` and ``text`` are not read. A passage shared by n documents gives
    n - 1 comparisons, each between pieces cut to the reach of the match. Every
    passage is found, whichever documents share it.
    """
    suffixes = scratch.store(sparse_suffixes(docs), "suffixes")
    firsts = (
        suffixes.groupBy("beginning")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .select("beginning", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    )
    # Written first: Spark splits a very frequent beginning only in a join of tables that it shuffles for the join alone.
    firsts = scratch.store(firsts, "firsts")
    matches = (
        suffixes.join(firsts, "beginning")
        .where("doc_id <> first_doc_id or start <> first_start")
        .select("doc_id", "first_doc_id", (F.col("start") - F.col("first_start")).alias("shift"), "reach_left", "reach_right")
    )
    matches = _joined(matches, ["doc_id", "first_doc_id", "shift"], "reach_left", "reach_right").select(
        "doc_id", "first_doc_id", "shift", F.col("reach_left").alias("low"), F.col("reach_right").alias("high")
    )
    matches = scratch.store(matches.withColumn("match", F.monotonically_increasing_id()), "matches")
    # Both pieces of a match are asked for in one table, so whole texts are shuffled once; the pieces then meet by match.
    match = ["match", "doc_id", "first_doc_id", "low"]
    size = (F.col("high") - F.col("low")).alias("size")
    wanted = matches.select(*match, F.col("doc_id").alias("text_id"), F.lit(True).alias("own"), F.col("low").alias("at"), size).unionByName(
        matches.select(*match, F.col("first_doc_id").alias("text_id"), F.lit(False).alias("own"), (F.col("low") - F.col("shift")).alias("at"), size)
    )
    # Each piece takes the characters next to it along, which tell whether its outer words are whole.
    # Where a text begins later, spaces stand in for what it lacks.
    piece = F.expr("concat(repeat(' ', -at), substring(concat(' ', text), greatest(at, 0) + 1, size + 2 + least(at, 0)))")
    matched, _ = _apart_by_ids(docs.select("doc_id", "text"), matches.select("doc_id").unionByName(matches.select(F.col("first_doc_id").alias("doc_id"))))
    pieces = wanted.join(matched.withColumnRenamed("doc_id", "text_id"), "text_id").select(*match, "own", piece.alias("piece"))
    pieces = pieces.groupBy(*match).agg(F.max(F.when(F.col("own"), F.col("piece"))).alias("ours"), F.max(F.when(~F.col("own"), F.col("piece"))).alias("theirs"))
    pieces = pieces.select("doc_id", "first_doc_id", "low", "ours", "theirs")

    def each(doc_id: int, first_doc_id: int, low: int, ours: str, theirs: str) -> Iterable[tuple]:
        runs = equal_runs(ours, theirs)
        if doc_id != first_doc_id:
            yield from ((doc_id, first_doc_id, low - 1 + start, low - 1 + end, None) for start, end in runs)
        yield from ((doc_id, None, low - 1 + start, low - 1 + end, window) for start, end, window in open_windows(ours, runs))

    compared = scratch.store(map_rows(pieces, each, "doc_id long, first_doc_id long, start int, end int, window long"), "compared")
    windows = compared.where("window is not null").drop("first_doc_id")
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last")
    shared = scratch.store(shared.drop("last"), "shared")
    later = windows.join(shared, "window").where("doc_id > first_doc_id")
    columns = ["doc_id", "first_doc_id", "start", "end"]
    runs = compared.where("window is null").select(columns).unionByName(later.select(columns))
    return _joined(runs, ["doc_id"], "start", "end", F.min("first_doc_id").alias("first_doc_id"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of ``text``; all other columns stay as they are."""
    cuts = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    kept = F.expr(
        "array_join(transform(sequence(0, size(_cuts)), i -> substring(text, if(i = 0, 0, _cuts[i - 1].end) + 1,"
        " if(i = size(_cuts), length(text), _cuts[i].start) - if(i = 0, 0, _cuts[i - 1].end))), '')"
    )
    touched, rest = _apart_by_ids(docs, passages)
    joined = touched.join(cuts, F.col("doc_id") == F.col("_id"), "left")
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept)).select(docs.columns).unionByName(rest)


def passages_across_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    return repeated_passages(read_table(spark, tables_dir, "documents"), Scratch(spark, "passages"))
