"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from reelstat.schemas import MEDIA_SNAPSHOT, VIEW_EVENT


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def events(spark, rows):
    """View events from (media_id, visitor_key, ip, country, received_at, percent_viewed[, ingest_date[, event_key]])."""
    full = []
    for i, r in enumerate(rows):
        media, visitor, ip, country, received, pct = r[:6]
        ingest = day(r[6]) if len(r) > 6 and r[6] else day((received or "2024-01-01")[:10]) if received and received[:4].isdigit() else day("2024-01-05")
        key = r[7] if len(r) > 7 else f"ev{i:04d}"
        full.append((key, media, ingest, visitor, received, pct, ip, country, None, None, None, None, None, None, None))
    return spark.createDataFrame(full, VIEW_EVENT)


def snapshots(spark, rows):
    """Snapshots from (media_id, snapshot_date, channel, play_count, play_rate, hours_watched)."""
    full = [
        (m, day(d), ch, f"title {m}", f"https://example.test/{m}", "2024-01-01T00:00:00Z", f"h{m}", pc, pr, hw, 0.5, 10)
        for m, d, ch, pc, pr, hw in rows
    ]
    return spark.createDataFrame(full, MEDIA_SNAPSHOT)


# The small golden data set: three videos, four visitors, replays, offsets,
# nulls and histogram bin edges.
GOLDEN_EVENTS = [
    ("a", "v1", "192.0.2.1", "US", "2024-01-01T10:00:00Z", 0.2),
    ("a", "v1", "192.0.2.1", "US", "2024-01-01T11:00:00Z", 0.9),
    ("a", "v1", "192.0.2.1", "US", "2024-01-01T11:00:00Z", 0.9),
    ("b", "v1", "192.0.2.9", "CA", "2024-01-02T09:00:00Z", 1.0),
    ("a", "v2", "192.0.2.2", "US", "2024-01-01T23:30:00-05:00", 0.15),
    ("a", "v2", "192.0.2.2", "US", "2024-01-01T08:00:00Z", None),
    ("b", "v3", "192.0.2.3", None, "2024-01-02T12:00:00Z", None),
    ("c", "v4", "192.0.2.4", "US", "2024-01-02T13:00:00Z", 0.0),
]

GOLDEN_SNAPSHOTS = [
    ("a", "2024-01-01", "Facebook", 10, 0.2, 1.0),
    ("a", "2024-01-02", "Facebook", 30, 0.25, 1.5),
    ("b", "2024-01-02", "YouTube", 70, 0.5, 4.4),
]
