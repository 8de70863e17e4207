"""Entry functions for the model, metric, monitoring and quality results.

Each reads the landed input tables of one data set and returns a lazy
DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import approx, campaigns, media_history, metrics, model, monitoring, quality, trends
from reelstat.operators.star import StarSchema, build_star_schema
from reelstat.sources import cursors
from reelstat.sources.tables import Tables

DEFAULT_AS_OF = "2026-04-15"


def _star(spark: SparkSession, tables_dir: str) -> StarSchema:
    t = Tables(spark, tables_dir)
    return build_star_schema(t.view_events(), t.media_snapshots())


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.typed_events(Tables(spark, tables_dir).view_events())


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir)


def fact_media_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.fact_media_engagement(Tables(spark, tables_dir).view_events())


def dim_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.dim_visitor(Tables(spark, tables_dir).view_events())


def dim_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.dim_media(Tables(spark, tables_dir).media_snapshots())


def best_session_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.best_session_per_day(Tables(spark, tables_dir).view_events())


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.load_counts(Tables(spark, tables_dir).view_events())


def table_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return monitoring.table_preview(fact_media_engagement(spark, tables_dir), n)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.late_event_report(_typed(spark, tables_dir))


def replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.replay_duplicates(Tables(spark, tables_dir).view_events())


def snapshot_daily_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = model.snapshot_history(Tables(spark, tables_dir).media_snapshots())
    return monitoring.snapshot_daily_deltas(history)


def stats_event_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    events = t.view_events()
    return monitoring.stats_event_reconciliation(
        model.dim_media(t.media_snapshots()), events, model.fact_media_engagement(events)
    )


def video_freshness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.video_freshness(t.media_registry(), model.fact_media_engagement(t.view_events()), as_of)


def watch_depth_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.watch_depth_by_video(fact_media_engagement(spark, tables_dir))


def watch_depth_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return metrics.watch_depth_by_channel(s.fact, s.dim_media)


def new_vs_returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.new_vs_returning_visitors(fact_media_engagement(spark, tables_dir))


def weekly_channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return trends.weekly_channel_engagement(s.fact, s.dim_media)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.visitor_retention(fact_media_engagement(spark, tables_dir))


def channel_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return trends.channel_audience_overlap(s.fact, s.dim_media)


def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.title_changes(model.snapshot_history(Tables(spark, tables_dir).media_snapshots()))


def campaign_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_engagement(Tables(spark, tables_dir).view_events())


def dim_media_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media_history.dim_media_history(model.snapshot_history(Tables(spark, tables_dir).media_snapshots()))


def country_engagement_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return metrics.country_engagement_by_channel(s.fact, s.dim_visitor, s.dim_media)


def visitor_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.visitor_relocations(_typed(spark, tables_dir))


def approx_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_visitors(Tables(spark, tables_dir).view_events())


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_visitors(_typed(spark, tables_dir))


def approx_watch_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_watch_percentiles(fact_media_engagement(spark, tables_dir))


def cursor_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursors.cursor_audit(Tables(spark, tables_dir).pull_cursors())


def current_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cursors.current_cursors(t.media_registry(), t.pull_cursors())


def ingest_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursors.ingest_cursors(_typed(spark, tables_dir))


def incremental_extract(spark: SparkSession, tables_dir: str, overlap_seconds: int = 3600) -> DataFrame:
    t = Tables(spark, tables_dir)
    registry = t.media_registry()
    return cursors.incremental_extract(
        model.typed_events(t.view_events()),
        registry,
        cursors.current_cursors(registry, t.pull_cursors()),
        overlap_seconds,
    )


def plays_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.plays_by_channel(dim_media(spark, tables_dir))


def play_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.play_rate_by_channel(dim_media(spark, tables_dir))


def hours_share_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hours_share_by_channel(dim_media(spark, tables_dir))


def visitors_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.visitors_by_country(dim_visitor(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return metrics.top_countries(dim_visitor(spark, tables_dir), k)


def daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return metrics.daily_engagement(s.fact, s.dim_media)


def channel_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.channel_daily_engagement(daily_engagement(spark, tables_dir))


def watch_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.watch_histogram(fact_media_engagement(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return metrics.kpi_summary(s.dim_media, s.dim_visitor, s.fact)


def quality_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_checks(_star(spark, tables_dir).tables())


def quality_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.uniqueness_checks(_star(spark, tables_dir).tables())


def quality_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_checks(spark, _star(spark, tables_dir).tables())


def quality_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_count_checks(_star(spark, tables_dir).tables())


def quality_freshness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.freshness_check(fact_media_engagement(spark, tables_dir), as_of)


def quality_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.quality_report(spark, _star(spark, tables_dir).tables(), as_of)


def quality_verdict(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.quality_verdict(quality_report(spark, tables_dir, as_of))


def media_version_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media_history.media_version_engagement(fact_media_engagement(spark, tables_dir), dim_media_history(spark, tables_dir))
