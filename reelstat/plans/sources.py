"""Entry functions for the stored API pages, responses and snapshot gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources import pages, responses
from reelstat.sources.tables import Tables


def paged_event_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.paged_event_source(Tables(spark, tables_dir).event_pages())


def page_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_fetch_outcomes(Tables(spark, tables_dir).event_pages())


def media_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.media_lookup(Tables(spark, tables_dir).media_responses())


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    stored = t.media_responses()
    bounds = stored.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return responses.snapshot_gaps(t.media_registry(), stored, "1970-01-01", "1970-01-01").limit(0)
    return responses.snapshot_gaps(t.media_registry(), stored, str(bounds["lo"]), str(bounds["hi"]))


def failed_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pulls that landed nothing, with the first page that failed."""
    return pages.failed_pulls(Tables(spark, tables_dir).event_pages())
