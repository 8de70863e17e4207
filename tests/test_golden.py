"""The model and metrics on a small hand-built data set with known answers."""

import pytest

from reelstat.operators import metrics, quality
from reelstat.operators.star import build_star_schema
from tests.builders import GOLDEN_EVENTS, GOLDEN_SNAPSHOTS, day, events, snapshots


@pytest.fixture
def star(spark):
    return build_star_schema(events(spark, GOLDEN_EVENTS), snapshots(spark, GOLDEN_SNAPSHOTS))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dimensions_keep_the_latest_rows(star):
    assert rows(star.dim_visitor) == [
        ("v1", "192.0.2.9", "CA"),
        ("v2", "192.0.2.2", "US"),
        ("v3", "192.0.2.3", None),
        ("v4", "192.0.2.4", "US"),
    ]
    media = {r["media_id"]: (r["play_count"], r["play_rate"]) for r in star.dim_media.collect()}
    assert media == {"a": (30, 0.25), "b": (70, 0.5)}


def test_fact_keeps_the_best_session_on_the_written_date(star):
    assert sorted(star.fact.collect(), key=lambda r: (r[0], r[1])) == [
        ("a", "v1", day("2024-01-01"), 0.9),
        ("a", "v2", day("2024-01-01"), 0.15),
        ("b", "v1", day("2024-01-02"), 1.0),
        ("b", "v3", day("2024-01-02"), None),
        ("c", "v4", day("2024-01-02"), 0.0),
    ]


def test_daily_engagement_labels_channels(star):
    got = [tuple(r) for r in metrics.daily_engagement(star.fact, star.dim_media).collect()]
    assert got == [
        (day("2024-01-01"), "a", 2, "Facebook"),
        (day("2024-01-02"), "b", 2, "YouTube"),
        (day("2024-01-02"), "c", 1, None),
    ]


def test_top_countries_histogram_and_share(star):
    assert [tuple(r) for r in metrics.top_countries(star.dim_visitor).collect()] == [(1, "US", 2), (2, "CA", 1)]
    hist = rows(metrics.watch_histogram(star.fact).select("media_id", "bin", "n"))
    assert hist == [("a", 3, 1), ("a", 18, 1), ("b", 19, 1), ("c", 0, 1)]
    share = {r["channel"]: round(r["share"], 6) for r in metrics.hours_share_by_channel(star.dim_media).collect()}
    assert share == {"Facebook": 0.254237, "YouTube": 0.745763}


def test_headline_numbers(star):
    k = metrics.kpi_summary(star.dim_media, star.dim_visitor, star.fact).collect()
    assert len(k) == 1
    r = k[0]
    assert (r.total_plays, r.unique_visitors, r.hours_watched, r.engagement_events, r.countries_reached) == (100, 4, 5, 5, 2)
    assert r.total_plays_text == "100"


def test_thousands_separators(spark):
    from pyspark.sql import functions as F

    from reelstat.functions.display import thousands

    got = spark.range(1).select(thousands(F.lit(1234567)).alias("t"), thousands(F.lit(0)).alias("z")).first()
    assert (got.t, got.z) == ("1,234,567", "0")


def test_quality_passes_at_the_limit_and_freshness_fails_a_day_later(spark, star):
    report = quality.quality_report(spark, star.tables(), "2024-02-01")
    assert report.count() == 24
    assert all(r.passed for r in report.collect())
    late = quality.quality_report(spark, star.tables(), "2024-02-02")
    failed = [(r.check_name, r.observed) for r in late.collect() if not r.passed]
    assert failed == [("freshness", 31)]
