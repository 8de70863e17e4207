"""Stored API pages: paging, retries, failures and duplicates."""

import datetime as dt
import json

from reelstat.sources import pages, responses

PAGE_SCHEMA = (
    "fetch_id bigint, pull_id bigint, media_id string, run_date date, start_date string, page int, "
    "per_page int, attempt int, requested_at timestamp, status int, body string"
)
RUN = dt.date(2026, 3, 1)
AT = dt.datetime(2026, 3, 1, 8, 0)


def body(n, start=0):
    return json.dumps([{"event_key": f"e{start + i}", "visitor_key": "v", "percent_viewed": 1 if i % 2 else 0.5} for i in range(n)])


def stored(spark, attempts):
    rows = [
        (i, pull, "m1", RUN, None, page, 100, attempt, AT, status, text)
        for i, (pull, page, attempt, status, text) in enumerate(attempts)
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_short_page_does_not_end_a_pull(spark):
    df = stored(spark, [(1, 1, 1, 200, body(2)), (1, 2, 1, 200, body(1, 2)), (1, 3, 1, 200, body(2, 3)), (1, 4, 1, 200, "[]")])
    got = pages.paged_event_source(df).orderBy("page", "position").collect()
    assert [(r.page, r.position, r.event_key) for r in got] == [(1, 1, "e0"), (1, 2, "e1"), (2, 1, "e2"), (3, 1, "e3"), (3, 2, "e4")]
    assert [r.percent_viewed for r in got] == [0.5, 1.0, 0.5, 0.5, 1.0]


def test_retries_and_duplicates_count_once(spark):
    df = stored(
        spark,
        [(1, 1, 1, 429, "rate limited"), (1, 1, 2, 500, "oops"), (1, 1, 3, 200, body(2)), (1, 1, 4, 200, body(2)), (1, 2, 1, None, None), (1, 2, 2, 200, "[]")],
    )
    assert pages.paged_event_source(df).count() == 2
    outcome = {r.page: r for r in pages.page_fetch_outcomes(df).collect()}
    assert (outcome[1].attempts, outcome[1].failed_attempts, outcome[1].rate_limited, outcome[1].records) == (4, 2, 1, 2)
    assert (outcome[2].ok, outcome[2].records, outcome[2].last_status) == (True, 0, 200)


def test_failed_pulls_land_nothing_and_are_reported(spark):
    df = stored(
        spark,
        [
            (1, 1, 1, 200, body(2)), (1, 2, 1, 401, "no"), (1, 2, 2, 401, "no"),
            (2, 1, 1, 200, body(2)),
            (3, 1, 1, 200, body(1)), (3, 3, 1, 200, "[]"),
        ],
    )
    assert pages.paged_event_source(df).count() == 0
    failed = {r.pull_id: r.failed_page for r in pages.failed_pulls(df).collect()}
    assert failed == {1: 2, 2: 2, 3: 2}


def test_media_lookup_picks_the_newest_usable_response(spark):
    schema = "fetch_id bigint, media_id string, endpoint string, run_date date, requested_at timestamp, status int, body string"
    later = AT + dt.timedelta(minutes=5)
    rows = [
        (1, "m1", "stats", RUN, AT, 200, '{"play_count": 10, "play_rate": 1, "visitors": 3.0}'),
        (2, "m1", "stats", RUN, later, 200, "{}"),
        (3, "m1", "details", RUN, AT, 503, "<html>service unavailable</html>"),
        (4, "m1", "details", RUN, later, 200, '{"name": " Title ", "url": null, "extra": {"a": 1}}'),
        (5, "m2", "stats", RUN, AT, None, None),
    ]
    got = {(r.media_id, r.endpoint): r for r in responses.media_lookup(spark.createDataFrame(rows, schema)).collect()}
    stats = got[("m1", "stats")]
    assert (stats.ok, stats.play_count, stats.play_rate, stats.visitors, stats.hours_watched, stats.name) == (True, 10, 1.0, 3, None, None)
    details = got[("m1", "details")]
    assert (details.ok, details.name, details.url, details.play_count) == (True, " Title ", None, None)
    assert got[("m2", "stats")].ok is False


def test_sample_pulls_split_into_landed_and_failed(spark):
    from tests.conftest import data_dir

    stored_pages = spark.read.parquet(f"{data_dir('sf0.01')}/event_pages.parquet")
    outcomes = pages.pull_outcomes(stored_pages).collect()
    landed = {r.pull_id for r in pages.paged_event_source(stored_pages).select("pull_id").distinct().collect()}
    failed = {r.pull_id for r in pages.failed_pulls(stored_pages).collect()}
    assert not landed & failed
    assert {r.pull_id for r in outcomes} >= landed | failed
    assert all(r.failed_page is not None for r in outcomes if not r.succeeded)


def test_a_body_that_is_an_object_gives_no_events(spark):
    df = stored(spark, [(1, 1, 1, 200, '{"error": "x"}'), (1, 2, 1, 200, "[]")])
    assert pages.paged_event_source(df).count() == 0


def test_a_video_registered_after_the_last_run_has_no_gap(spark):
    registry = spark.createDataFrame([("m1", "Tube", dt.datetime(2026, 5, 1))], "media_id string, channel string, registered_at timestamp")
    schema = "fetch_id bigint, media_id string, endpoint string, run_date date, requested_at timestamp, status int, body string"
    fetched = spark.createDataFrame([(1, "m2", "stats", RUN, AT, 200, "{}")], schema)
    assert responses.snapshot_gaps(registry, fetched, str(RUN), str(RUN)).count() == 0
