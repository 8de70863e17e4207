"""Stretches of a text that repeat with a fixed period, found with multi-scale minimizers.

A run is a stretch of consecutive words whose smallest period is ``q`` words,
that spans the period at least three times and can't be extended without
breaking it. Short periods are scanned directly: the text is compared with
itself shifted by each of them. Longer periods fall into scales. In a scale,
word windows as long as its largest period are hashed, and of each few windows
in a row the one with the smallest hash stays. Inside a run the same windows
stay one period later, and as a window covers a whole period, its next equal
one lies exactly one period away. Such pairs name the periods to look at; the
matches are then extended to the left and right.

Documents of a slice are searched together, one after the other with a word of
its own between them, so short texts don't pay for the work of starting.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from reelstat.llm.arrow_rows import map_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Times that a run spans its period at least, and the words it has at least.
MIN_TIMES = 3
MIN_WORDS = 24
#: Periods up to this one are scanned directly.
SHORT = 12
_FACTOR, _MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)

COLLAPSED = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def _equal_stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches with this period (not always their smallest) that are long enough."""
    same = np.zeros(len(words) - period + 2, bool)
    np.equal(words[period:], words[:-period], out=same[1:-1])
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= max(MIN_WORDS, MIN_TIMES * period)
    return starts[long], ends[long]


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row, by doubling: long windows are made of two shorter ones."""
    hashes, reach = words, 1
    while reach < size:
        step = min(reach, size - reach)
        hashes = hashes[: len(hashes) - step] * _FACTOR + (hashes[step:] ^ (hashes[step:] >> np.uint64(31))) * _MIXER
        reach += step
    return hashes ^ (hashes >> np.uint64(29))


def _combined(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` values in a row."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = choose(values[: len(values) - step], values[step:])
        reach += step
    return values


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest of some ``width`` values in a row; equal ones stay together."""
    lowest = np.zeros(len(values) + width - 1, values.dtype)
    lowest[width - 1 : len(values)] = _combined(values, width, np.minimum)
    return np.flatnonzero(values == _combined(lowest, width, np.maximum))


def _long_periods(words: np.ndarray, bounds: np.ndarray) -> Iterable[tuple[int, int]]:
    """Places and periods above SHORT at which a run may lie; every run has one."""
    sizes, low = np.diff(bounds), SHORT + 1
    while sizes.max(initial=0) > MIN_TIMES * low:
        # Texts that are too short for this scale are left out.
        inside = np.flatnonzero(np.repeat(sizes > MIN_TIMES * low, sizes))
        high = low + low // 2
        # Windows are as long as the largest period. A run of the smallest still holds ``width`` of them twice, a period apart.
        width = (MIN_TIMES - 1) * low - high + 1
        hashes = _window_hashes(words[inside], high)
        if len(hashes) >= width:
            kept = _minima(hashes, width)
            kept = kept[np.argsort(hashes[kept], kind="stable")]
            places, values = inside[kept], hashes[kept]
            gaps = np.diff(places)
            found = np.flatnonzero((values[1:] == values[:-1]) & (gaps >= low) & (gaps <= high))
            yield from zip(places[found].tolist(), gaps[found].tolist())
        low = high + 1


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run, by start and period.

    ``words`` are numbers of words (unsigned 64-bit) of several texts;
    ``bounds`` has where each text starts and, last, where the final one ends.
    A number that occurs once must stand between texts.
    """
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT, len(words) // MIN_TIMES) + 1):
        for start, end in zip(*(edge.tolist() for edge in _equal_stretches(words, period))):
            smallest.setdefault((start, end), period)
    candidates: dict[tuple[int, int], None] = {}
    for place, period in _long_periods(words, bounds):
        candidates[int(np.searchsorted(bounds, place, "right")) - 1, period] = None
    for text, period in sorted(candidates, key=lambda candidate: candidate[1]):
        first, last = bounds[text : text + 2].tolist()
        if last - first >= MIN_TIMES * period:
            for start, end in zip(*(edge.tolist() for edge in _equal_stretches(words[first:last], period))):
                # Runs with a smaller period came first and hold the same stretch.
                smallest.setdefault((first + start, first + end), period)
    return sorted((start, end, period) for (start, end), period in smallest.items())


def text_runs(texts: list[str | None]) -> list[tuple[list[str], list[tuple[int, int, int]]]]:
    """Each text's words and its runs as start, length and period."""
    numbers: dict[str, int] = {}
    split, coded, bounds, single = [], [], [0], count(1 << 40)
    for text in texts:
        words = WORD.findall(text or "")
        split.append(words)
        coded.extend([numbers.setdefault(word, len(numbers)) for word in words])
        coded.append(next(single))
        bounds.append(len(coded))
    codes = np.array(coded, np.uint64)
    codes = (codes + np.uint64(1)) * _FACTOR
    codes ^= codes >> np.uint64(32)
    codes *= _MIXER
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, period in find_runs(codes, np.array(bounds)):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        found[text].append((start - bounds[text], end - start, period))
    return list(zip(split, found))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that a run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return words if kept.all() else [words[place] for place in np.flatnonzero(kept).tolist()]


def runs(docs: DataFrame) -> DataFrame:
    """``doc_id, start, length, period`` of every run of every text, counted in words from 0.

    Null and empty texts have none. Repeated rows give their runs each time,
    and further columns are not read.
    """

    def each(rows: list[tuple]) -> Iterable[tuple]:
        for (doc_id, _), (_, found) in zip(rows, text_runs([text for _, text in rows])):
            yield from ((doc_id, *run) for run in found)

    return map_slices(docs.select("doc_id", "text"), each, "doc_id long, start long, length long, period long")


def collapsed(docs: DataFrame) -> DataFrame:
    """``doc_id, text``: runs cut down to their first period, words joined by single spaces.

    Null texts become empty. Repeated rows stay, and further columns are not read.
    """

    def each(rows: list[tuple]) -> Iterable[tuple]:
        for (doc_id, _), (words, found) in zip(rows, text_runs([text for _, text in rows])):
            yield doc_id, " ".join(without_repeats(words, found))

    return map_slices(docs.select("doc_id", "text"), each, "doc_id long, text string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    The run with the greatest length in periods stands in the row; among equals
    the first, then the one with the smallest period. Documents without runs,
    null and empty texts among them, have nulls there and digests of what is
    left. Repeated rows stay, and further columns are not read. Texts are
    searched whole, and memory follows the longest ones.
    """
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def each(rows: list[tuple]) -> Iterable[tuple]:
        for (doc_id, _), (words, found) in zip(rows, text_runs([text for _, text in rows])):
            most = (None,) * 4
            for start, length, period in found:
                if most[0] is None or length * most[2] > most[1] * period:
                    most = start, length, period, 1000 * length // period
            listed = "".join(f"{start},{length},{period}\n" for start, length, period in found)
            yield doc_id, len(found), *most, digest(listed), digest(" ".join(without_repeats(words, found)))

    return map_slices(docs.select("doc_id", "text"), each, COLLAPSED)
