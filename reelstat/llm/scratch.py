"""Intermediate tables of one run, kept in the cluster's shared folder.

Cutting a plan with a written Parquet table instead of a cached or locally
checkpointed one means that a lost executor costs only its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.workspace import run_folder


class Scratch:
    """A fresh shared folder for the tables one run of a job writes."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def store(self, table: DataFrame, name: str, *parts_by: str) -> DataFrame:
        """Write a table once and go on from the written copy; with ``parts_by``, later filters on these columns read only their parts."""
        path = f"{self.folder}/{name}"
        table.write.partitionBy(*parts_by).parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
