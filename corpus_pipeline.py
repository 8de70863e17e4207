"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and writes its result to
the cluster's shared folder, so a stopped run can be looked into and a lost
executor never costs more than the tasks it was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import language, packing, repeated_passages, secrets, simhash
from reelstat.llm.scratch import Scratch
from reelstat.sources.tables import read_table


#: Words that workers remember while packing; they serve all stages, so this leaves memory for the others.
REMEMBERED_WORDS = 200_000


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; documents that lack a label get the predicted one.

    Where no labelled document allows a prediction, labels stay as they are.
    """
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = docs.withColumn("_found", language.language_of(F.col("text"), profiles))
    known = known.where(F.col("_found.lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.simhash_groups(docs, Scratch(spark, "simhash"))
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each long passage only in the first document that has it; documents with nothing else go."""
    scratch = Scratch(spark, "passages")
    passages = scratch.store(repeated_passages.repeated_passages(docs, scratch), "passages")
    cut = repeated_passages.without_passages(docs.withColumn("_filled", F.trim("text") != ""), passages)
    emptied = (F.trim("text") == "") & F.col("_filled")
    return _measured(cut.where(~F.coalesce(emptied, F.lit(False))), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    scratch = Scratch(spark, "secrets")
    found = scratch.store(secrets.scan(docs, scratch).select("doc_id", "lead", "value"), "found")
    return _measured(secrets.redacted(docs, found), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their place in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    return packing.pack(docs, vocabulary, Scratch(spark, "packing"), remembered_words=REMEMBERED_WORDS)


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


STAGES = [
    ("languages", keep_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data set; returns the packed sequences."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
    return docs
