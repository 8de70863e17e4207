"""Pull cursors: where each video's next incremental event pull starts.

A cursor is kept per video, never globally, so a newly registered video gets
its whole history. The saved cursor table records every save; the current
cursor is the latest save, and an unreadable latest save means a full load.
The next cursor is derived from landed data, never from the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.event_time import parse_cursor
from reelstat.operators.latest import greatest_per_key
from reelstat.operators.model import TYPED_EVENTS_SQL


def current_cursors(registry: DataFrame, saves: DataFrame) -> DataFrame:
    """Per registered video: the cursor instant of its latest save, or a full load."""
    latest = greatest_per_key(saves, ["media_id"], ["saved_at", "last_run"])
    since = parse_cursor(F.col("last_run"))
    return (
        registry.select("media_id")
        .join(latest, "media_id", "left")
        .select("media_id", since.alias("since"))
        .withColumn("full_load", F.col("since").isNull())
    )


def cursor_audit(saves: DataFrame) -> DataFrame:
    """Unreadable saves and cursors that moved backwards, per video.

    The window holds one video's saves, about one per run day.
    """
    parsed = saves.withColumn("instant", parse_cursor(F.col("last_run")))
    readable = parsed.where(F.col("instant").isNotNull())
    w = Window.partitionBy("media_id").orderBy("saved_at", "last_run")
    steps = readable.withColumn("prev_instant", F.lag("instant").over(w))
    regressions = steps.groupBy("media_id").agg(
        F.count_if(F.col("instant") < F.col("prev_instant")).alias("regressions"),
        F.max("instant").alias("latest_readable"),
    )
    counts = parsed.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("saves"), F.count_if(F.col("instant").isNull()).alias("unreadable")
    )
    return counts.join(regressions, "media_id", "left").select(
        "media_id",
        "saves",
        "unreadable",
        F.coalesce("regressions", F.lit(0)).cast("bigint").alias("regressions"),
        "latest_readable",
    )


def ingest_cursors(typed: DataFrame) -> DataFrame:
    """Next pull cursor per video: its newest landed event instant."""
    return (
        typed.where(F.col("received_ts").isNotNull())
        .groupBy("media_id")
        .agg(F.max("received_ts").alias("since"))
    )


def incremental_extract(typed: DataFrame, registry: DataFrame, cursors: DataFrame, overlap_seconds: int = 3600) -> DataFrame:
    """Landed events a run must process, given each registered video's cursor.

    ``cursors`` holds one row per registered video (``media_id, since,
    full_load``), so joining it to the events is a join with a table of one row
    per video.
    """
    start = F.col("since") - F.expr(f"INTERVAL {int(overlap_seconds)} SECONDS")
    keep = F.col("full_load") | (F.col("received_ts") >= start)
    registered = cursors.join(registry.select("media_id"), "media_id", "left_semi")
    return (
        typed.join(registered, "media_id", "inner")
        .where(keep)
        .select(*[c for c in typed.columns])
    )


_CURSOR_SQL = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
  THEN timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) END"""

CURRENT_CURSORS_SQL = f"""
SELECT r.media_id, s.since, s.since IS NULL AS full_load FROM media_registry r LEFT JOIN (
  SELECT media_id, {_CURSOR_SQL.format(c="last_run")} AS since FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY saved_at DESC, last_run DESC NULLS LAST) AS rn
    FROM pull_cursors) WHERE rn = 1
) s ON r.media_id = s.media_id
"""

CURSOR_AUDIT_SQL = f"""
WITH p AS (SELECT *, {_CURSOR_SQL.format(c="last_run")} AS instant FROM pull_cursors),
r AS (SELECT media_id, instant, lag(instant) OVER (PARTITION BY media_id ORDER BY saved_at, last_run) AS prev
      FROM p WHERE instant IS NOT NULL)
SELECT c.media_id, c.saves, c.unreadable, coalesce(g.regressions, 0) AS regressions, g.latest_readable FROM
  (SELECT media_id, count(*) AS saves, count(*) FILTER (WHERE instant IS NULL) AS unreadable FROM p GROUP BY media_id) c
  LEFT JOIN (SELECT media_id, count(*) FILTER (WHERE instant < prev) AS regressions, max(instant) AS latest_readable
             FROM r GROUP BY media_id) g ON c.media_id = g.media_id
"""

INGEST_CURSORS_SQL = f"""
SELECT media_id, max(received_ts) AS since FROM ({TYPED_EVENTS_SQL}) t
WHERE received_ts IS NOT NULL GROUP BY media_id
"""

INCREMENTAL_EXTRACT_SQL = f"""
SELECT t.* FROM ({TYPED_EVENTS_SQL}) t JOIN ({CURRENT_CURSORS_SQL}) c ON t.media_id = c.media_id
WHERE c.full_load OR t.received_ts >= c.since - INTERVAL 1 HOUR
"""
