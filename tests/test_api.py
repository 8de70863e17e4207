"""The API client, its data source and its lookups over answers saved as files; all answers are made up for the tests."""

import json

import pytest

from reelstat.plans import fetch
from reelstat.sources import api, api_tables
from tests.conftest import data_dir
from tests.oracle import assert_matches


def save(folder, name, *answers):
    path = folder / f"{name}.jsonl"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps({"status": status, "body": body}) + "\n" for status, body in answers))


def events(*keys, at="2026-03-02T10:00:00Z"):
    return json.dumps([{"event_key": key, "received_at": at, "percent_viewed": 1} for key in keys])


@pytest.fixture
def read(spark, tmp_path, monkeypatch):
    """Reads the saved answers as the data source; pages end at once, without waits between attempts."""
    spark.dataSource.register(api_tables.VideoEvents)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return lambda videos, **options: spark.read.format("video_events").options(url=f"file:{tmp_path}", videos=videos, **options).load()


def test_waits_and_attempts_are_bounded():
    waits = []
    answers = [(429, "slow down"), (None, None), (500, "no"), (200, "{}")]
    answer = api.ask(lambda request, attempt: answers[attempt - 1], api.Request("stats", "m"), waits.append)
    assert waits == [60, 2] and (answer.attempts, answer.status, answer.content, answer.wait_seconds) == (3, 500, None, 62)
    answers = [(200, "[1]"), (200, '{"a": 1}')]
    answer = api.ask(lambda request, attempt: answers[attempt - 1], api.Request("stats", "m"), waits.append)
    assert (answer.attempts, answer.content, answer.wait_seconds) == (2, {"a": 1}, 1)


def test_short_pages_and_retries(read, tmp_path):
    save(tmp_path, "events/m1/all/1", (200, events("a", "b")))
    save(tmp_path, "events/m1/all/2", (None, None), (200, events("c")))
    save(tmp_path, "events/m1/all/3", (200, events("d", "e")))
    save(tmp_path, "events/m1/all/4", (200, "[]"))
    save(tmp_path, "events/m1/all/5", (200, events("beyond")))
    got = read("m1").orderBy("page", "position").collect()
    assert [(row["page"], row["position"], row["event_key"], row["percent_viewed"]) for row in got] == [
        (1, 1, "a", 1.0), (1, 2, "b", 1.0), (2, 1, "c", 1.0), (3, 1, "d", 1.0), (3, 2, "e", 1.0),
    ]


def test_a_failed_pull_gives_no_rows_and_leaves_the_others(read, tmp_path):
    save(tmp_path, "events/m1/all/1", (200, events("a")))
    save(tmp_path, "events/m1/all/2", (401, "no"), (401, "no"), (401, "no"))
    save(tmp_path, "events/m2/all/1", (200, events("b")))
    save(tmp_path, "events/m2/all/2", (200, "[]"))
    assert [row["event_key"] for row in read("m1,m2", failed="skip").collect()] == ["b"]
    with pytest.raises(Exception, match="page 2 of m1 failed with status 401"):
        read("m1,m2").collect()


def test_filters_change_which_pages_are_asked_for(read, tmp_path):
    # Only the pages since the cursor exist, and none of the other video: any further request would fail.
    save(tmp_path, "events/m1/2026-03-02T09:00:00Z/1", (200, json.dumps(json.loads(events("old", at="2026-03-02T08:00:00Z")) + json.loads(events("new")))))
    save(tmp_path, "events/m1/2026-03-02T09:00:00Z/2", (200, "[]"))
    wanted = read("m1,m2").where("media_id = 'm1' AND received_ts >= timestamp '2026-03-02T09:00:00Z'")
    assert [row["event_key"] for row in wanted.collect()] == ["new"]


def test_one_failed_lookup_leaves_the_others(spark, tmp_path):
    save(tmp_path, "stats/m1", (200, '{"play_count": 3}'))
    save(tmp_path, "stats/m3", (500, "no"), (200, '{"play_count": 4}'))
    videos = spark.createDataFrame([("m1",), ("m2",), ("m3",), (None,)], "media_id string")
    got = {row["media_id"]: row for row in api_tables.look_up(videos, "stats", api.FileTransport(str(tmp_path))).collect()}
    assert {video: (row["succeeded"], row["status"], row["attempts"]) for video, row in got.items()} == {
        "m1": (True, 200, 1), "m2": (False, None, 3), "m3": (True, 200, 2),
    }


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_replayed_requests_match_the_ranked_attempts(spark, data_set):
    root = data_dir(data_set)
    assert_matches(fetch.api_fetch_replay(spark, root), root, fetch.API_FETCH_REPLAY_SQL)
