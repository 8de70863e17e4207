"""The star-schema model: typed events, the engagement fact and both dimensions.

- ``typed_events``: landed events with a declared shape, the event instant,
  the written event date and a cleaned watch percentage.
- ``fact_media_engagement``: the best watch percentage per video, visitor and
  written event day. A plain ``max`` aggregation: replays and re-pulls only
  raise the maximum, so the fact is idempotent and order independent.
- ``dim_visitor``: one row per visitor with the IP and country of their latest
  event.
- ``dim_media``: one row per video with its most recent statistics snapshot.
- ``best_session_per_day``: the whole winning event row per fact key.

Null keys are kept as groups of their own; no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.event_time import clean_double, parse_instant, written_date
from reelstat.operators.latest import greatest_per_key
from reelstat.schemas import DIM_MEDIA_COLUMNS, FACT_KEYS, SNAPSHOT_VALUE_COLUMNS

TYPED_EVENT_COLUMNS = [
    "event_key",
    "media_id",
    "ingest_date",
    "visitor_id",
    "ip_address",
    "country",
    "received_ts",
    "event_date",
    "watched_percent",
]


def typed_events(events: DataFrame) -> DataFrame:
    """Landed events with parsed time fields; one row per input row."""
    instant = parse_instant(F.col("received_at"))
    return (
        events.withColumn("received_ts", instant)
        .select(
            "event_key",
            "media_id",
            "ingest_date",
            F.col("visitor_key").alias("visitor_id"),
            F.col("ip").alias("ip_address"),
            "country",
            "received_ts",
            written_date(F.col("received_at"), F.col("received_ts")).alias("event_date"),
            clean_double(F.col("percent_viewed")).alias("watched_percent"),
        )
    )


def fact_from_typed(typed: DataFrame) -> DataFrame:
    """Engagement fact from typed events."""
    return (
        typed.groupBy("media_id", "visitor_id", F.col("event_date").alias("date"))
        .agg(F.max("watched_percent").alias("watched_percent"))
        .select(*FACT_KEYS, "watched_percent")
    )


def fact_media_engagement(events: DataFrame) -> DataFrame:
    """Engagement fact from raw landed events."""
    return fact_from_typed(typed_events(events))


def visitor_working_copy(typed: DataFrame) -> DataFrame:
    """Visitor dimension with the winning event's instant kept for later merges."""
    return greatest_per_key(
        typed, ["visitor_id"], ["received_ts", "ip_address", "country"]
    ).select("visitor_id", "ip_address", "country", "received_ts")


def dim_visitor_from_typed(typed: DataFrame) -> DataFrame:
    return visitor_working_copy(typed).drop("received_ts")


def dim_visitor(events: DataFrame) -> DataFrame:
    """Visitor dimension from raw landed events."""
    return dim_visitor_from_typed(typed_events(events))


def media_working_copy(snapshots: DataFrame) -> DataFrame:
    """Media dimension with the winning snapshot's date kept for later merges."""
    return greatest_per_key(
        snapshots, ["media_id"], ["snapshot_date", *SNAPSHOT_VALUE_COLUMNS]
    ).select(*DIM_MEDIA_COLUMNS, "snapshot_date")


def dim_media(snapshots: DataFrame) -> DataFrame:
    """Media dimension: each video's latest snapshot, kept whole."""
    return media_working_copy(snapshots).select(*DIM_MEDIA_COLUMNS)


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """One snapshot per video and day; a same-day rerun keeps the greatest record."""
    return greatest_per_key(
        snapshots, ["media_id", "snapshot_date"], SNAPSHOT_VALUE_COLUMNS
    ).select("media_id", "snapshot_date", *SNAPSHOT_VALUE_COLUMNS)


BEST_SESSION_COLUMNS = [
    "media_id",
    "visitor_id",
    "event_date",
    "watched_percent",
    "event_key",
    "received_ts",
    "ingest_date",
    "ip_address",
    "country",
]


def best_session_per_day(events: DataFrame) -> DataFrame:
    """The whole best session per video, visitor and written event day."""
    return greatest_per_key(
        typed_events(events),
        ["media_id", "visitor_id", "event_date"],
        ["watched_percent", "received_ts", "event_key", "ingest_date", "ip_address", "country"],
    ).select(*BEST_SESSION_COLUMNS)


# DuckDB statements stating what the model computes, over tables registered
# under their input names; used by the tests as an independent check.

_DATE_RE = "[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
_TIME_RE = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

RECEIVED_TS_SQL = f"""timezone('UTC', CASE
    WHEN regexp_full_match(received_at, '{_DATE_RE}T{_TIME_RE}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
      THEN try_cast(received_at AS TIMESTAMPTZ)
    WHEN regexp_full_match(received_at, '{_DATE_RE} {_TIME_RE}')
      THEN try_cast(received_at || '+00:00' AS TIMESTAMPTZ)
    WHEN regexp_full_match(received_at, '{_DATE_RE}')
      THEN try_cast(received_at || ' 00:00:00+00:00' AS TIMESTAMPTZ)
  END)"""

# Raw event rows with the parsed instant (ts) and written event date added.
EVENTS_WITH_TIME_SQL = f"""
SELECT *, CASE WHEN ts IS NOT NULL THEN CAST(substr(received_at, 1, 10) AS DATE) END AS event_date
FROM (SELECT *, {RECEIVED_TS_SQL} AS ts FROM view_events)
"""

TYPED_EVENTS_SQL = f"""
SELECT event_key, media_id, ingest_date, visitor_key AS visitor_id, ip AS ip_address, country,
       ts AS received_ts, event_date,
       CASE WHEN isnan(percent_viewed) THEN NULL ELSE percent_viewed END AS watched_percent
FROM ({EVENTS_WITH_TIME_SQL})
"""

FACT_MEDIA_ENGAGEMENT_SQL = f"""
SELECT media_id, visitor_id, event_date AS date, max(watched_percent) AS watched_percent
FROM ({TYPED_EVENTS_SQL}) t
GROUP BY media_id, visitor_id, event_date
"""

DIM_VISITOR_SQL = f"""
SELECT visitor_id, ip_address, country FROM (
  SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY
      received_ts DESC NULLS LAST, ip_address DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM ({TYPED_EVENTS_SQL}) t
) WHERE rn = 1
"""

_SNAPSHOT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in SNAPSHOT_VALUE_COLUMNS)

DIM_MEDIA_SQL = f"""
SELECT {", ".join(DIM_MEDIA_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY snapshot_date DESC, {_SNAPSHOT_ORDER}) AS rn
  FROM media_snapshots
) WHERE rn = 1
"""

SNAPSHOT_HISTORY_SQL = f"""
SELECT media_id, snapshot_date, {", ".join(SNAPSHOT_VALUE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id, snapshot_date ORDER BY {_SNAPSHOT_ORDER}) AS rn
  FROM media_snapshots
) WHERE rn = 1
"""

BEST_SESSION_PER_DAY_SQL = f"""
SELECT {", ".join(BEST_SESSION_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id, visitor_id, event_date ORDER BY
      watched_percent DESC NULLS LAST, received_ts DESC NULLS LAST, event_key DESC NULLS LAST,
      ingest_date DESC NULLS LAST, ip_address DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM ({TYPED_EVENTS_SQL}) t
) WHERE rn = 1
"""
