"""The dashboard job: every result table and the headline row from one build.

The star schema is written once to a working folder and every result is
computed from that written copy, so all tables agree with each other (for
example, daily engagement adds up to the headline engagement events minus fact
rows without a date). Results are written as Parquet below the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import metrics
from reelstat.operators.star import StarSchema, build_star_schema
from reelstat.plans.star_schema import read_star_schema, write_star_schema
from reelstat.sources.tables import Tables
from reelstat.workspace import run_folder

RESULT_TABLES = (
    "plays_by_channel",
    "play_rate_by_channel",
    "hours_share_by_channel",
    "top_countries",
    "daily_engagement",
    "watch_histogram",
    "kpi_summary",
)


def dashboard_results(star: StarSchema, top_k: int = 10) -> dict[str, DataFrame]:
    return {
        "plays_by_channel": metrics.plays_by_channel(star.dim_media),
        "play_rate_by_channel": metrics.play_rate_by_channel(star.dim_media),
        "hours_share_by_channel": metrics.hours_share_by_channel(star.dim_media),
        "top_countries": metrics.top_countries(star.dim_visitor, top_k),
        "daily_engagement": metrics.daily_engagement(star.fact, star.dim_media),
        "watch_histogram": metrics.watch_histogram(star.fact),
        "kpi_summary": metrics.kpi_summary(star.dim_media, star.dim_visitor, star.fact),
    }


def write_dashboard(spark: SparkSession, star: StarSchema, output: str, build_folder: str) -> DataFrame:
    """Write the star schema once, then every result table; returns the headline row."""
    write_star_schema(star, build_folder, mode="errorifexists")
    built = read_star_schema(spark, build_folder)
    for name, df in dashboard_results(built).items():
        df.write.mode("overwrite").parquet(f"{output}/{name}")
    return spark.read.parquet(f"{output}/kpi_summary")


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "dashboard")
    star = build_star_schema(t.view_events(), t.media_snapshots())
    return write_dashboard(spark, star, f"{folder}/results", f"{folder}/build")
