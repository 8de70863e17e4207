"""Load monitoring over landed events and snapshots.

Counts per video and landing day, lateness, replays, snapshot deltas, the
comparison of source-reported plays with landed events, and visitors seen in
several countries. All are grouped aggregations with map-side partial
aggregation, so a hot video is reduced on every mapper before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.model import (
    DIM_MEDIA_SQL,
    DIM_VISITOR_SQL,
    FACT_MEDIA_ENGAGEMENT_SQL,
    EVENTS_WITH_TIME_SQL,
    SNAPSHOT_HISTORY_SQL,
    TYPED_EVENTS_SQL,
)
from reelstat.schemas import VIEW_EVENT_COLUMNS


def load_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("media_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("event_key").alias("distinct_events")
    )


def table_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in key order (ascending, nulls first)."""
    order = [F.asc_nulls_first(c) for c in ("media_id", "visitor_id", "date")]
    head = fact.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "media_id",
        "visitor_id",
        "date",
        "watched_percent",
    )


def late_event_report(typed: DataFrame) -> DataFrame:
    return (
        typed.where(F.col("event_date").isNotNull())
        .groupBy("media_id", F.datediff("ingest_date", "event_date").alias("lateness_days"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_key").alias("events"))
    )


def replay_duplicates(events: DataFrame) -> DataFrame:
    """Exact copies and event keys landed with differing content, per video.

    Rows are compared by a 256-bit digest of their whole content, counted before
    the shuffle, so no raw row crosses the network.
    """
    # Adding zero makes 0.0 of -0.0, which is equal to it but written differently.
    content = [
        (F.col(field.name) + F.lit(0.0)).alias(field.name) if field.dataType.typeName() == "double" else F.col(field.name)
        for field in events.schema.fields
        if field.name in VIEW_EVENT_COLUMNS
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*content)), 256)).alias("digest")
    distinct_rows = (
        events.select("media_id", "event_key", digest)
        .groupBy("media_id", "event_key", "digest")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_key = distinct_rows.groupBy("media_id", "event_key").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return (
        per_key.groupBy("media_id")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("variants").cast("bigint").alias("distinct_rows"),
            F.count("event_key").alias("distinct_keys"),
            F.count_if(F.col("event_key").isNotNull() & (F.col("variants") >= 2)).alias("changed_keys"),
        )
        .select(
            "media_id",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
            "distinct_keys",
            "changed_keys",
        )
    )


def snapshot_daily_deltas(history: DataFrame) -> DataFrame:
    """Per-interval increases between consecutive stored snapshots of a video.

    The window holds one video's stored days, one row per day.
    """
    w = Window.partitionBy("media_id").orderBy("snapshot_date")

    def prev(column: str):
        return F.lag(column).over(w)

    return history.select(
        "media_id",
        "snapshot_date",
        prev("snapshot_date").alias("prev_snapshot_date"),
        F.datediff("snapshot_date", prev("snapshot_date")).alias("days_gap"),
        (F.col("play_count") - prev("play_count")).alias("play_delta"),
        (F.col("visitors") - prev("visitors")).alias("visitors_delta"),
        (F.col("hours_watched") - prev("hours_watched")).alias("hours_delta"),
    )


def stats_event_reconciliation(dim_media: DataFrame, events: DataFrame, fact: DataFrame) -> DataFrame:
    """Source-reported plays against landed events and fact rows, per video."""
    reported = dim_media.select("media_id", F.col("play_count").alias("reported_plays"))
    landed = events.groupBy("media_id").agg(F.count_distinct("event_key").alias("landed_events"))
    rows = fact.groupBy("media_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = reported.join(landed, "media_id", "full").join(rows, "media_id", "left")
    return joined.select(
        "media_id",
        "reported_plays",
        F.coalesce("landed_events", F.lit(0)).alias("landed_events"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.when(F.col("reported_plays") != 0, F.coalesce("landed_events", F.lit(0)) / F.col("reported_plays")).alias(
            "ratio"
        ),
    )


def visitor_relocations(typed: DataFrame) -> DataFrame:
    return (
        typed.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.count_distinct("country").alias("countries"),
            F.count_distinct("ip_address").alias("ip_addresses"),
            F.count(F.lit(1)).alias("events"),
            F.min("received_ts").alias("first_seen"),
            F.max("received_ts").alias("last_seen"),
        )
        .where(F.col("countries") >= 2)
    )


# DuckDB statements of the monitors.

LOAD_COUNTS_SQL = """
SELECT media_id, ingest_date, count(*) AS records, count(DISTINCT event_key) AS distinct_events
FROM view_events GROUP BY media_id, ingest_date
"""

TABLE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY media_id NULLS FIRST, visitor_id NULLS FIRST, date NULLS FIRST) AS INTEGER) AS rank,
       media_id, visitor_id, date, watched_percent
FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f
ORDER BY media_id NULLS FIRST, visitor_id NULLS FIRST, date NULLS FIRST LIMIT 5
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT media_id, CAST(ingest_date - event_date AS INTEGER) AS lateness_days, count(*) AS rows,
       count(DISTINCT event_key) AS events
FROM ({TYPED_EVENTS_SQL}) t WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

REPLAY_DUPLICATES_SQL = """
WITH k AS (
  SELECT media_id, event_key, sum(copies) AS rows, count(*) AS variants FROM (
    SELECT *, count(*) AS copies FROM view_events GROUP BY ALL
  ) GROUP BY media_id, event_key
)
SELECT media_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(variants) AS BIGINT) AS distinct_rows,
       CAST(sum(rows) - sum(variants) AS BIGINT) AS exact_copies, count(event_key) AS distinct_keys,
       count(*) FILTER (WHERE event_key IS NOT NULL AND variants >= 2) AS changed_keys
FROM k GROUP BY media_id
"""

SNAPSHOT_DAILY_DELTAS_SQL = f"""
SELECT media_id, snapshot_date,
  lag(snapshot_date) OVER w AS prev_snapshot_date,
  CAST(snapshot_date - lag(snapshot_date) OVER w AS INTEGER) AS days_gap,
  play_count - lag(play_count) OVER w AS play_delta,
  visitors - lag(visitors) OVER w AS visitors_delta,
  hours_watched - lag(hours_watched) OVER w AS hours_delta
FROM ({SNAPSHOT_HISTORY_SQL}) h
WINDOW w AS (PARTITION BY media_id ORDER BY snapshot_date)
"""

STATS_EVENT_RECONCILIATION_SQL = f"""
WITH r AS (SELECT media_id, play_count AS reported_plays FROM ({DIM_MEDIA_SQL}) d),
l AS (SELECT media_id, count(DISTINCT event_key) AS landed_events FROM view_events GROUP BY media_id),
f AS (SELECT media_id, count(*) AS fact_rows FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) x GROUP BY media_id)
SELECT coalesce(r.media_id, l.media_id) AS media_id, r.reported_plays,
  coalesce(l.landed_events, 0) AS landed_events, coalesce(f.fact_rows, 0) AS fact_rows,
  CASE WHEN r.reported_plays <> 0 THEN coalesce(l.landed_events, 0) / r.reported_plays END AS ratio
FROM r FULL OUTER JOIN l ON r.media_id = l.media_id
LEFT JOIN f ON coalesce(r.media_id, l.media_id) = f.media_id
"""

VISITOR_RELOCATIONS_SQL = f"""
SELECT visitor_id, count(DISTINCT country) AS countries, count(DISTINCT ip_address) AS ip_addresses,
       count(*) AS events, min(received_ts) AS first_seen, max(received_ts) AS last_seen
FROM ({TYPED_EVENTS_SQL}) t WHERE visitor_id IS NOT NULL GROUP BY visitor_id
HAVING count(DISTINCT country) >= 2
"""

RAW_EVENTS_SQL = "SELECT * FROM view_events"

RAW_LANDING_COUNTS_SQL = """
SELECT ingest_date, media_id, count(*) AS records FROM view_events GROUP BY ingest_date, media_id
"""

RAW_EVENT_QUARANTINE_SQL = f"""
SELECT * EXCLUDE (ts, event_date),
       CASE WHEN visitor_key IS NULL OR regexp_full_match(visitor_key, '[ \t\n\r\f]*') THEN 'missing_visitor'
            ELSE 'bad_received_at' END AS reason
FROM ({EVENTS_WITH_TIME_SQL})
WHERE visitor_key IS NULL OR regexp_full_match(visitor_key, '[ \t\n\r\f]*') OR event_date IS NULL
"""

INGEST_MONITOR_SQL = f"""
SELECT media_id, count(*) AS rows, count(*) FILTER (WHERE visitor_key IS NULL) AS missing_visitor,
       count(*) FILTER (WHERE event_date IS NULL) AS bad_received_at,
       count(*) FILTER (WHERE event_date IS NOT NULL AND ingest_date - event_date > 1) AS late_rows
FROM ({EVENTS_WITH_TIME_SQL})
GROUP BY media_id
"""

STAR_TABLE_COUNTS_SQL = f"""
SELECT 'dim_media' AS table_name, count(*) AS rows FROM ({DIM_MEDIA_SQL}) a
UNION ALL SELECT 'dim_visitor', count(*) FROM ({DIM_VISITOR_SQL}) b
UNION ALL SELECT 'fact_media_engagement', count(*) FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) c
"""
