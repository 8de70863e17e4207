"""Stores round-trip, landing appends, reruns replace, and the gate protects the target."""

import datetime as dt
import gzip
import json
import os
from pathlib import Path

import pytest
from reelstat.operators.star import build_star_schema
from reelstat.plans.refresh import read_published, validated_refresh
from reelstat.plans.star_schema import read_star_schema, write_star_schema
from reelstat.sources import layouts, versioned
from tests.builders import GOLDEN_EVENTS, GOLDEN_SNAPSHOTS, events, snapshots
from tests.test_pages import body


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gate_publishes_only_passing_builds(spark, scratch):
    target = f"{scratch}/target"
    good = build_star_schema(events(spark, GOLDEN_EVENTS), snapshots(spark, GOLDEN_SNAPSHOTS))
    ok = validated_refresh(spark, good, target, "2024-02-01", staging=f"{scratch}/stage-1")
    assert ok.ok and ok.report.count() == 24
    first = versioned.current_version(spark, target)
    published = read_published(spark, target)
    assert as_set(published.fact) == as_set(good.fact)
    before = sorted(os.listdir(target))
    stale = validated_refresh(spark, good, target, "2024-03-01", staging=f"{scratch}/stage-2")
    assert not stale.ok and stale.published is None
    assert sorted(os.listdir(target)) == before
    assert versioned.current_version(spark, target) == first


def test_star_schema_round_trip(spark, scratch):
    star = build_star_schema(events(spark, GOLDEN_EVENTS), snapshots(spark, GOLDEN_SNAPSHOTS))
    counts = write_star_schema(star, f"{scratch}/star")
    assert counts == {"dim_media": 2, "dim_visitor": 4, "fact_media_engagement": 5}
    back = read_star_schema(spark, f"{scratch}/star")
    for name, df in star.tables().items():
        assert as_set(back.tables()[name]) == as_set(df)
    assert os.path.isdir(f"{scratch}/star/fact_media_engagement/date=2024-01-01")


def test_per_video_array_files_are_scanned(spark, scratch):
    root = f"{scratch}/raw"
    files = {
        ("a", "2024-01-01"): [{"event_key": "k1", "visitor_key": "v1", "percent_viewed": 1, "country": "US"}, {"event_key": "k2"}],
        ("b", "2024-01-02"): [{"event_key": "k3", "device": {"browser": "x", "mobile": True}}],
    }
    for (media, d), items in files.items():
        os.makedirs(f"{root}/{media}/date={d}")
        with open(f"{root}/{media}/date={d}/events.json", "w") as out:
            json.dump(items, out, indent=2)
    got = layouts.scan_event_arrays(spark, root).orderBy("event_key").collect()
    assert [(r.event_key, r.media_id, r.ingest_date.isoformat(), r.percent_viewed) for r in got] == [
        ("k1", "a", "2024-01-01", 1.0),
        ("k2", "a", "2024-01-01", None),
        ("k3", "b", "2024-01-02", None),
    ]
    assert got[2].device.mobile is True
    assert layouts.scan_event_arrays(spark, f"{scratch}/none").count() == 0


def test_tasks_list_and_read_array_files_of_any_form(spark, scratch):
    # Made-up files: compressed, in UTF-16, with a missing element, cut off, empty and hidden.
    files = {"a": gzip.compress(b'[{"event_key": "zipped"}]'), "b": '[{"event_key": "\u00fc"}]'.encode("utf-16"), "c": b'[null, {"event_key": "k"}]', "d": b'[{"event_key": "x"', "e": b""}
    for media, content in files.items():
        os.makedirs(f"{scratch}/{media}/date=2024-01-01")
        with open(f"{scratch}/{media}/date=2024-01-01/events.json{'.gz' * (media == 'a')}", "wb") as out:
            out.write(content)
    with open(f"{scratch}/a/date=2024-01-01/_events.json", "w") as out:
        out.write('[{"event_key": "hidden"}]')
    got = layouts.scan_event_arrays(spark, scratch)
    # The plan names no files, however many there are.
    assert got.inputFiles() == []
    assert sorted((r.media_id, r.event_key or "") for r in got.collect()) == [("a", "zipped"), ("b", "\u00fc"), ("c", ""), ("c", "k"), ("d", "")]


# Ids made up for the tests: signs that folder names escape, and other alphabets.
ODD_IDS = ["a/b=c", "50% [x]{y}", "a b+c", "é:ü", "%2F", "'\"#*?^\\"]
