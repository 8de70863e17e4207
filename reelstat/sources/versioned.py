"""Tables published as immutable versions with a commit marker.

A version is written to its own folder ``<root>/v-<number>-<id>``, numbered
from the last committed one, so that clocks play no part in the order. It
becomes visible only when its ``_COMMITTED`` marker is written, after all of
its data. Readers take the newest committed version, so they never see a
half-written table or tables from two different runs, and a failed run leaves
the current version as it was. Nothing is ever rewritten in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstat.sources import fs

MARKER = "_COMMITTED"


def new_version_name(spark: SparkSession, root: str) -> str:
    """A name for the version after the last committed one below ``root``."""
    versions = committed_versions(spark, root)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    return f"v-{number:020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    names = [n for n in fs.list_dirs(spark, root) if n.startswith("v-")]
    return [n for n in names if fs.exists(spark, f"{root}/{n}/{MARKER}")]


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else None


def commit(spark: SparkSession, version_path: str, note: str = "") -> None:
    fs.write_text(spark, f"{version_path}/{MARKER}", note or "committed\n")


def write_version(spark: SparkSession, root: str, df: DataFrame, partition_by=None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new committed version of a single table; returns its path."""
    path = f"{root}/{new_version_name(spark, root)}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/data")
    commit(spark, path)
    return path


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The newest committed version of a single table, or None when there is none."""
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path}/data")
