"""Every check is seen to fail on its corruption, without raising."""

from reelstat.operators import quality
from reelstat.operators.star import build_star_schema
from tests.builders import GOLDEN_EVENTS, GOLDEN_SNAPSHOTS, events, snapshots

AS_OF = "2024-02-01"


def failed(spark, tables):
    return sorted((r.table_name, r.check_name, r.target) for r in quality.quality_report(spark, tables, AS_OF).collect() if not r.passed)


def golden(spark, extra_events=()):
    return build_star_schema(events(spark, GOLDEN_EVENTS + list(extra_events)), snapshots(spark, GOLDEN_SNAPSHOTS)).tables()


def test_null_visitor_fails_both_null_checks(spark):
    tables = golden(spark, [("a", None, "192.0.2.7", "US", "2024-01-01T09:00:00Z", 0.5)])
    assert failed(spark, tables) == [
        ("dim_visitor", "not_null", "visitor_id"),
        ("fact_media_engagement", "not_null", "visitor_id"),
    ]


def test_junk_time_gives_a_null_date(spark):
    tables = golden(spark, [("a", "v9", "192.0.2.7", "US", "junk", 0.5, "2024-01-05")])
    assert failed(spark, tables) == [("fact_media_engagement", "not_null", "date")]


def test_surplus_keys_count_nulls_as_equal(spark):
    dim = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "visitor_id string").selectExpr(
        "visitor_id", "'x' AS ip_address", "'US' AS country"
    )
    tables = dict(golden(spark), dim_visitor=dim)
    report = {(r.table_name, r.check_name): r.observed for r in quality.quality_report(spark, tables, AS_OF).collect()}
    assert report[("dim_visitor", "unique")] == 2


def test_two_equal_fact_rows_with_a_null_date(spark):
    fact = spark.createDataFrame([("a", "v1", None, 0.5), ("a", "v1", None, 0.5)], "media_id string, visitor_id string, date date, watched_percent double")
    tables = dict(golden(spark), fact_media_engagement=fact)
    report = {(r.table_name, r.check_name): r.observed for r in quality.quality_report(spark, tables, AS_OF).collect()}
    assert report[("fact_media_engagement", "unique")] == 1


def test_missing_columns_fail_without_error(spark):
    tables = golden(spark)
    tables["dim_media"] = tables["dim_media"].drop("title")
    tables["fact_media_engagement"] = tables["fact_media_engagement"].drop("date")
    report = quality.quality_report(spark, tables, AS_OF).collect()
    assert len(report) == 24 and all(r.passed is not None for r in report)
    assert sorted((r.table_name, r.check_name, r.target) for r in report if not r.passed) == [
        ("dim_media", "column_present", "title"),
        ("fact_media_engagement", "column_present", "date"),
        ("fact_media_engagement", "freshness", "date"),
        ("fact_media_engagement", "not_null", "date"),
        ("fact_media_engagement", "unique", "media_id,visitor_id,date"),
    ]


def test_one_row_media_and_empty_fact(spark):
    tables = golden(spark)
    tables["dim_media"] = tables["dim_media"].limit(1)
    tables["fact_media_engagement"] = tables["fact_media_engagement"].limit(0)
    assert failed(spark, tables) == [
        ("dim_media", "min_rows", "*"),
        ("fact_media_engagement", "freshness", "date"),
        ("fact_media_engagement", "min_rows", "*"),
    ]
    verdict = quality.quality_verdict(quality.quality_report(spark, tables, AS_OF)).first()
    assert (verdict.passed_checks, verdict.failed_checks, verdict.ok) == (21, 3, False)
