"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is bound into
one vector by rotating its letters' vectors by their place and multiplying
them, and a text is the sum of its trigrams' vectors. A language's profile is
the sum of its labelled texts; a text gets the language whose profile has the
largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import read_table

DIMENSIONS = 512
SEED = 3
#: About so many labelled texts of each language are learned from, chosen by a hash of their id.
TRAIN_ROWS = 5000
UNDETERMINED = "und"
_SCALE = 1_000_000


class _Letters:
    """Rotated random vectors of the letters seen so far; at most one row for each letter of Unicode."""

    def __init__(self):
        self.number = np.full(0x110000, -1, np.int32)
        self.rotated = np.zeros((3, 0, DIMENSIONS), np.int8)
        self.is_letter = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        new = np.unique(codes[self.number[codes] < 0])
        if new.size:
            self.number[new] = self.rotated.shape[1] + np.arange(new.size)
            signs = np.stack([np.random.default_rng([SEED, code]).integers(0, 2, DIMENSIONS) for code in new.tolist()])
            signs = (2 * signs - 1).astype(np.int8)
            self.rotated = np.concatenate([self.rotated, np.stack([np.roll(signs, turn, axis=1) for turn in range(3)])], axis=1)
        return self.number[codes]


_letters: list[_Letters] = []


def text_vector(text: str | None) -> np.ndarray | None:
    """The sum of a text's trigram vectors at length 1; None for null or without any letter.

    Case does not count, and a run of anything but letters is one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    if not _letters:
        _letters.append(_Letters())
    letters = _letters[0]
    alphabetic = letters.is_letter[codes]
    if not alphabetic.any():
        return None
    codes = np.concatenate([[32], np.where(alphabetic, codes, 32), [32]])
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    numbers = letters.numbers(codes).astype(np.int64)
    trigrams, counts = np.unique((numbers[:-2] << 40) | (numbers[1:-1] << 20) | numbers[2:], return_counts=True)
    total, low = np.zeros(DIMENSIONS, np.float32), (1 << 20) - 1
    for start in range(0, len(trigrams), 4096):
        part = trigrams[start : start + 4096]
        bound = letters.rotated[2][part >> 40] * letters.rotated[1][part >> 20 & low] * letters.rotated[0][part & low]
        total += counts[start : start + 4096].astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else total


class Profiles(NamedTuple):
    """Learned languages and their profile vectors, one row each, at length 1."""

    languages: list[str]
    vectors: np.ndarray


def learn_profiles(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> Profiles:
    """Profiles from the ``text`` and non-null ``lang`` of labelled documents.

    ``train_rows`` bounds how many texts are read of each language. Sums are
    taken as whole numbers, so they do not depend on the order of the rows.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros((0, DIMENSIONS)))
    shares = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, train_rows / size))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SCALE)) < shares[F.col("lang")] * _SCALE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                vector = text_vector(text.as_py())
                if vector is not None:
                    sums[lang.as_py()] = sums.get(lang.as_py(), 0) + np.rint(vector * _SCALE).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.string()), pa.array(list(sums.values()), pa.list_(pa.int64()))], ["lang", "sums"])

    totals = (
        chosen.select("lang", "text")
        .mapInArrow(run, "lang string, sums array<long>")
        .select("lang", F.posexplode("sums").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    languages = sorted({row["lang"] for row in totals})
    vectors = np.zeros((len(languages), DIMENSIONS))
    for row in totals:
        vectors[languages.index(row["lang"]), row["place"]] = row["value"]
    return Profiles(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None])


def language_of(text: Column, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score`` of a text as one struct; see :func:`identify`."""

    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for text in texts:
            vector = text_vector(text.as_py()) if profiles.languages else None
            cosines = np.zeros(1) if vector is None else profiles.vectors @ vector
            found.append(UNDETERMINED if vector is None else profiles.languages[int(cosines.argmax())])
            scores.append(float(min(1.0, max(0.0, cosines.max()))))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Spark may evaluate a deterministic function again for every later use of its result.
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text alone.

    The score is the cosine with the language's profile, 0 if negative. Null
    texts, texts without letters, and all texts when no language was learned
    are ``und`` with score 0. Equal cosines go to the first language in
    alphabetical order.
    """
    return docs.select("doc_id", language_of(F.col("text"), profiles).alias("found")).select("doc_id", "found.*")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    return identify(docs, learn_profiles(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
