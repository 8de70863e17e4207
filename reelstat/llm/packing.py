"""Packing tokenized documents into training sequences of fixed length.

What to pack together is decided on the histogram of lengths, which has one
entry for each possible length however many documents there are. Lengths are
sorted into coarse steps; patterns of a few steps that fill a sequence exactly
are enumerated, and non-negative least squares finds how often to repeat each
pattern so that together they use up the histogram. Repeats are rounded down,
each pattern is filled with documents, the last places by best fit, and what is
left over is packed by best fit alone. Documents then look up their places.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.arrow_rows import SLICE_ROWS
from reelstat.llm.recent import Recent
from reelstat.llm.scratch import Scratch
from reelstat.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: Coarse steps a sequence is divided into for patterns, and documents in a pattern.
STEPS = 64
PATTERN_DOCUMENTS = 4
END_ID = 0
#: Words whose ids a Python worker remembers at least; it holds up to twice as many.
REMEMBERED_WORDS = 600_000


class _Words:
    """Packed ids of recent words. Tokens never span white space, so words encode alone."""

    def __init__(self, path: str, remembered: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.packed = Recent(lambda word: self._encoded([word])[0], remembered)

    def _encoded(self, words: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def packed_ids(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = self.packed.unknown(set(words))
        for word, ids in zip(new, self._encoded(new)):
            self.packed.add(word, ids)
        return b"".join(map(self.packed.__getitem__, words))


@lru_cache(maxsize=2)
def _words(path: str, remembered: int) -> _Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Words(path, remembered)


PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, nth long, ids array<int>"


def token_pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Token ids of every document, ended by id 0 and cut where longer than a sequence.

    ``part, nth`` number the pieces of each length within a task. Null texts
    are empty and have the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, size = TaskContext.get().partitionId(), np.zeros(sequence_tokens + 1, np.int64), 4 * sequence_tokens
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                rows, packed = [], []
                for doc_id, text in zip(*(column.to_pylist() for column in batch.slice(first, SLICE_ROWS).columns)):
                    ids = _words(vocabulary, remembered_words).packed_ids(text or "") + END_ID.to_bytes(4, "little")
                    for number, start in enumerate(range(0, len(ids), size)):
                        piece = ids[start : start + size]
                        length = len(piece) // 4
                        rows.append((doc_id, number, start // 4, length, zlib.crc32(piece), task, seen[length]))
                        packed.append(piece)
                        seen[length] += 1
                if rows:
                    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                    ends = np.concatenate([[0], np.cumsum([row[3] for row in rows])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4"))))
                    yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def step_patterns(steps: int, documents: int, largest: int | None = None) -> list[list[int]]:
    """All falling lists of at most ``documents`` whole numbers that sum to ``steps``."""
    if not steps:
        return [[]]
    if not documents:
        return []
    return [
        [first, *rest]
        for first in range(min(steps, largest or steps), 0, -1)
        if first * documents >= steps
        for rest in step_patterns(steps - first, documents - 1, first)
    ]


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``matrix @ x`` closest to ``target``, by active sets (Lawson and Hanson)."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(target.max(initial=0)))
    for _ in range(3 * matrix.shape[1]):
        slope = matrix.T @ (target - matrix @ x)
        slope[active] = -np.inf
        if slope.max() <= tolerance:
            break
        active[slope.argmax()] = True
        while True:
            goal = np.zeros_like(x)
            goal[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            below = active & (goal <= tolerance)
            if not below.any():
                x = goal
                break
            share = np.min(x[below] / np.maximum(x[below] - goal[below], 1e-300))
            x = x + share * (goal - x)
            active &= x > tolerance
            x[~active] = 0
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, first, repeats, each, sequence, offset)``: where the documents of each length go.

    ``histogram`` counts the documents of each length from 0 to a full
    sequence. Of the documents with this length, those numbered from ``first``
    on fill ``repeats`` sequences from number ``sequence`` on, ``each`` side by
    side from ``offset``. The plan's size depends on the number of different
    lengths, not on the number of documents.
    """
    size = len(histogram) - 1
    left, used, plan, sequences = histogram.astype(np.int64), np.zeros(size + 1, np.int64), [], 0
    width = -(-size // STEPS)
    steps = -(-size // width)

    def fill(pattern: list[int], repeats: int) -> None:
        nonlocal sequences
        while repeats and left.any():
            chosen: dict[int, int] = {}
            room, wanted = size, [min(size, step * width) for step in pattern[:-1]]
            while room:
                bound = min(room, wanted.pop(0)) if wanted else room
                fits = np.flatnonzero(left[: bound + 1])
                fits = fits[::-1][:64]
                length = next((x for x in fits.tolist() if left[x] > chosen.get(x, 0)), 0)
                if not length and not wanted and bound == room:
                    break
                if length:
                    more = 1 if wanted or bound < room else max(1, min(room // length, int(left[length] // max(1, min(repeats, left[length]))) - chosen.get(length, 0)))
                    chosen[length] = chosen.get(length, 0) + more
                    room -= more * length
            if not chosen:
                return
            times = min(repeats, *(int(left[length]) // each for length, each in chosen.items()))
            offset = 0
            for length, each in chosen.items():
                plan.append((length, int(used[length]), times, each, sequences, offset))
                used[length] += times * each
                left[length] -= times * each
                offset += length * each
            sequences += times
            repeats -= times

    patterns = step_patterns(steps, PATTERN_DOCUMENTS)
    matrix = np.zeros((steps, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(matrix[:, column], np.array(pattern) - 1, 1)
    by_step = np.bincount((np.arange(1, size + 1) - 1) // width, left[1:], steps)
    repeats = np.floor(nonnegative_least_squares(matrix, by_step) + 1e-6).astype(int)
    for column in np.flatnonzero(repeats).tolist():
        fill(patterns[column], int(repeats[column]))
    fill([], int(left.sum()))
    return plan


def pack(
    docs: DataFrame, vocabulary: str, scratch: Scratch, sequence_tokens: int = SEQUENCE_TOKENS, remembered_words: int = REMEMBERED_WORDS
) -> DataFrame:
    """Every piece of every document with its ``ids``, ``sequence_id`` and ``offset`` there.

    No sequence has gaps or overlaps. Equal documents are packed one by one;
    an empty table gives an empty result. Further columns are not read. With
    fewer ``remembered_words`` workers need less memory and more time.
    """
    pieces = scratch.store(token_pieces(docs, vocabulary, sequence_tokens, remembered_words), "pieces")
    counts = scratch.store(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")), "counts")
    histogram = np.zeros(sequence_tokens + 1, np.int64)
    for length, number in counts.groupBy("length").agg(F.sum("pieces")).collect():
        histogram[length] = number
    plan = docs.sparkSession.createDataFrame(
        packing_plan(histogram), "length int, first long, repeats long, each long, sequence long, at long"
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["length", "part"]).withColumn("number", F.col("base") + F.col("nth"))
    # The plan has a few rows for each possible length, whatever the number of documents.
    placed = numbered.join(F.broadcast(plan), "length").where("number >= first and number < first + repeats * each")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        F.expr("sequence + (number - first) div each").alias("sequence_id"),
        F.expr("at + length * ((number - first) % each)").alias("offset"),
        "ids",
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document piece in the packed sequences, with a checksum of its ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack(read_table(spark, tables_dir, "documents"), vocabulary, Scratch(spark, "packing")).drop("ids")
