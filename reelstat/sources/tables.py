"""Access to the landed input tables of one data set.

A data set is a folder holding one Parquet table per input
(``view_events.parquet``, ``media_snapshots.parquet`` and so on). Readers
return plain DataFrames, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "media_registry",
    "view_events",
    "media_snapshots",
    "media_responses",
    "event_pages",
    "pull_cursors",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the data set under ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The input tables of one data set, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def view_events(self) -> DataFrame:
        return self.read("view_events")

    def media_snapshots(self) -> DataFrame:
        return self.read("media_snapshots")

    def media_registry(self) -> DataFrame:
        return self.read("media_registry")

    def media_responses(self) -> DataFrame:
        return self.read("media_responses")

    def event_pages(self) -> DataFrame:
        return self.read("event_pages")

    def pull_cursors(self) -> DataFrame:
        return self.read("pull_cursors")
