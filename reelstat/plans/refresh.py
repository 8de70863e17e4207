"""Validated refresh: stage, check, then publish behind the quality gate.

1. Build the star schema and write it to a staging folder outside the target.
2. Run the 24 quality checks on the staged tables as read back.
3. Only when every check passes, move the staged folder into the target as a
   new version and write its commit marker after all three tables are in
   place. Readers of the target take the newest committed version, so they
   never mix tables from two runs; a failed check leaves the target exactly
   as it was. Write failures raise, so the job never reports a success it did
   not achieve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import quality
from reelstat.operators.star import StarSchema, build_star_schema
from reelstat.plans.star_schema import read_star_schema, write_star_schema
from reelstat.schemas import QUALITY_REPORT
from reelstat.sources import fs, versioned
from reelstat.sources.tables import Tables
from reelstat.workspace import run_folder

DEFAULT_AS_OF = "2026-04-15"


@dataclass(frozen=True)
class RefreshResult:
    report: DataFrame
    ok: bool
    published: str | None


def publish(spark: SparkSession, staged: str, target: str) -> str:
    """Make a staged star-schema folder the target's newest committed version."""
    version = f"{target}/{versioned.new_version_name(spark, target)}"
    if not fs.rename(spark, staged, version):
        star = read_star_schema(spark, staged)
        write_star_schema(star, version, mode="errorifexists")
    versioned.commit(spark, version)
    return version


def read_published(spark: SparkSession, target: str) -> StarSchema | None:
    """The newest published star schema of ``target``, or None before the first."""
    version = versioned.current_version(spark, target)
    return read_star_schema(spark, version) if version else None


def validated_refresh(
    spark: SparkSession,
    star: StarSchema,
    target: str,
    as_of: str = DEFAULT_AS_OF,
    staging: str | None = None,
) -> RefreshResult:
    """Stage ``star``, check it and publish it to ``target`` when every check passes."""
    staged = staging or run_folder(spark, "staging")
    write_star_schema(star, staged, mode="errorifexists")
    staged_tables = read_star_schema(spark, staged)
    # The report is small (24 rows); it is materialised before the staged
    # folder moves, so it stays readable afterwards.
    rows = quality.quality_report(spark, staged_tables.tables(), as_of).collect()
    report = spark.createDataFrame(rows, QUALITY_REPORT)
    ok = all(r["passed"] for r in rows)
    published = publish(spark, staged, target) if ok else None
    return RefreshResult(report=report, ok=ok, published=published)


def validated_refresh_query(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the gated refresh into a new target folder; returns the 24-row report."""
    t = Tables(spark, tables_dir)
    target = run_folder(spark, "published")
    result = validated_refresh(spark, build_star_schema(t.view_events(), t.media_snapshots()), target, as_of)
    return result.report
