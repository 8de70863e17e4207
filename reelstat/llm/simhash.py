"""SimHash near-duplicate detection with pigeonring candidate filtering.

A document's 64-bit fingerprint holds the majority bits of its word shingles'
hashes. Documents whose fingerprints differ in few bits are linked, and linked
documents form groups.

The filter cuts the fingerprint into segments that lie on a ring. If two
fingerprints differ in at most ``d`` of their bits, then from some segment on
every run of consecutive segments stays within its share of ``d`` (one segment
within d/m, two within 2d/m, and so on). Such a chain leaves most of its
segments equal, so pairs are looked up by the equal segments, then the whole
chain is checked, which ends in the full bit distance. Larger tables use rings
whose chains leave more bits equal, so few unlike fingerprints meet at any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.arrow_rows import map_rows, sorted_groups
from reelstat.llm.components import connected_components
from reelstat.llm.groups import grouped_in_tasks, in_block_pairs, spanning_links
from reelstat.llm.scratch import Scratch
from reelstat.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: How many times likelier unlike texts agree in a lookup than random bits would.
ALIKE = 8
HASH_SEED = 42
BLOCK_ROWS = 2048
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for null or when there are no words.

    Words are runs of anything but space and the control characters 9 to 13,
    with A-Z in lower case. Texts shorter than a shingle count as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in range(size))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    while (part := np.fromiter(islice(hashes, _CHUNK), "<u8")).size:
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for each row."""

    def each(doc_id: int, text: str | None) -> Iterable[tuple]:
        bits = fingerprint(text, shingle_words)
        yield doc_id, bits - (1 << 64) if bits >> 63 else bits

    return map_rows(docs.select("doc_id", "text"), each, "doc_id long, fingerprint long")


class Ring(NamedTuple):
    """A way to cut fingerprints: how many segments lie on the ring, and how many of them a chain looks up."""

    segments: int
    chain: int

    def bits(self, position: int) -> int:
        """The bits of one segment; widths differ by one at most."""
        at = position % self.segments
        start, end = 64 * at // self.segments, 64 * (at + 1) // self.segments
        return (1 << end) - (1 << start)

    def unequal(self, max_bits: int) -> int:
        """How many segments of a chain may differ."""
        return self.chain * max_bits // self.segments

    def equal_bits(self, max_bits: int) -> int:
        """The least number of bits that a lookup compares."""
        return (self.chain - self.unequal(max_bits)) * (64 // self.segments)

    def lookup_count(self, max_bits: int) -> int:
        """The length of ``lookups``, counted without listing them."""
        ways = [1] + [0] * self.unequal(max_bits)
        for n in range(1, self.chain + 1):
            for unequal in range(min(len(ways) - 1, n * max_bits // self.segments), 0, -1):
                ways[unequal] += ways[unequal - 1]
        return self.segments * ways[-1]


def ring_for(rows: int, max_bits: int) -> Ring:
    """The ring that finds near fingerprints among ``rows`` with the least work.

    Each lookup costs one row, and one more for each fingerprint that it meets by chance.
    """

    def work(ring: Ring) -> float:
        return ring.lookup_count(max_bits) * (1 + ALIKE * rows / 2 ** ring.equal_bits(max_bits))

    return min((Ring(segments, chain) for segments in range(max_bits + 1, max_bits + 9) for chain in range(1, segments + 1)), key=work)


def lookups(ring: Ring, max_bits: int) -> list[tuple[int, int]]:
    """``(first segment, bits that must be equal)`` for each form a chain can take.

    A form names the segments of the chain that may differ; among the first n
    there are never more of them than n's share of the distance.
    """
    forms = [
        unequal
        for unequal in combinations(range(ring.chain), ring.unequal(max_bits))
        if all(sum(at < n for at in unequal) <= n * max_bits // ring.segments for n in range(1, ring.chain + 1))
    ]
    return [
        (start, sum(ring.bits(start + at) for at in range(ring.chain) if at not in unequal))
        for start in range(ring.segments)
        for unequal in forms
    ]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _chain_holds(one: np.uint64, others: np.ndarray, ring: Ring, start: int, max_bits: int) -> np.ndarray:
    """Which fingerprints stay within every cumulative budget from ``start``, all around the ring."""
    differing, covered = others ^ one, 0
    holds = np.ones(len(others), bool)
    for n in range(1, ring.segments + 1):
        covered |= ring.bits(start + n - 1)
        holds &= np.bitwise_count(differing & np.uint64(covered)) <= n * max_bits // ring.segments
    return holds


def near_links(prints: DataFrame, ring: Ring, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct fingerprint with its ``doc_id``. Within
    a set of rows that share looked-up segments, the links found form spanning
    trees: a dense group of n near copies gives n - 1 links, not n * n.
    """
    forms = lookups(ring, max_bits)
    keys = F.array(*[
        F.struct(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(_signed(equal)))).alias("key"), F.lit(start).alias("start"))
        for number, (start, equal) in enumerate(forms)
    ])
    rows = prints.select("doc_id", "fingerprint", F.explode(keys).alias("form")).select("doc_id", "fingerprint", "form.*")
    units = grouped_in_tasks(in_block_pairs(rows, "key", F.col("doc_id"), BLOCK_ROWS), ["key", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far = [], []
        for group in sorted_groups(batches, ["key", "low", "high"]):
            ids, start = group.column("doc_id").to_numpy(), group.column("start")[0].as_py()
            bits = group.column("fingerprint").to_numpy().view(np.uint64)
            one, other = spanning_links(len(ids), lambda at, rest: _chain_holds(bits[at], bits[rest], ring, start, max_bits))
            near += ids[one].tolist()
            far += ids[other].tolist()
            if len(near) > _CHUNK:
                yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64()), pa.array(far, pa.int64())], ["a", "b"])
                near, far = [], []
        yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64()), pa.array(far, pa.int64())], ["a", "b"])

    return units.select("key", "low", "high", "doc_id", "fingerprint", "start").mapInArrow(run, "a long, b long").distinct()


def simhash_groups(
    docs: DataFrame, scratch: Scratch, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, itself included. Null and empty texts have
    fingerprint 0 and link like any other. Other columns of ``docs`` are not
    read. Equal fingerprints are collapsed before anything is compared.
    """
    prints = scratch.store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    ring = ring_for(prints.count(), max_bits)
    components = connected_components(near_links(distinct, ring, max_bits), scratch)
    classes = distinct.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"), Scratch(spark, "simhash"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
