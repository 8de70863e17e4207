"""The media dimension with history, to read old engagement with the details of its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.model import FACT_MEDIA_ENGAGEMENT_SQL, SNAPSHOT_HISTORY_SQL

#: Details that a failed lookup leaves empty; the last reported value then stands.
REPORTED = ["title", "url", "created_at", "hashed_id"]


def dim_media_history(history: DataFrame) -> DataFrame:
    """One row per video and longest run of snapshots with the same channel and details.

    ``valid_to`` is the first day of the video's next row, null for the current
    one, so each day from the first snapshot on falls in exactly one row. A
    video has one snapshot a day at most, which bounds the windows.
    """
    order = Window.partitionBy("media_id").orderBy("snapshot_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = [F.last(F.when(F.col(name) != "", F.col(name)), ignorenulls=True).over(so_far).alias(name) for name in REPORTED]
    known = history.select("media_id", "snapshot_date", "channel", *standing)
    details = F.struct("channel", *REPORTED)
    starts = known.withColumn("before", F.lag(details).over(order)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(details))
    return starts.select(
        "media_id",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(order).alias("valid_to"),
        "channel",
        *REPORTED,
    )


def media_version_engagement(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Engagement while each version of a video's details was valid; versions without views have counts of 0.

    Days are matched to versions first, one row per video and day, so the fact
    itself is joined by equal keys only.
    """
    days = fact.where("date is not null").select("media_id", "date").distinct()
    within = (F.col("date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    days = days.join(history.select("media_id", "valid_from", "valid_to"), "media_id").where(within).select("media_id", "date", "valid_from")
    seen = fact.join(days, ["media_id", "date"]).groupBy("media_id", "valid_from").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("visitor_id").alias("visitors"), F.avg("watched_percent").alias("mean_percent")
    )
    active = days.groupBy("media_id", "valid_from").agg(F.count(F.lit(1)).alias("active_days"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("events", "active_days", "visitors")]
    return history.join(seen.join(active, ["media_id", "valid_from"]), ["media_id", "valid_from"], "left").select(
        "media_id", "valid_from", "valid_to", "channel", "title", *counts, "mean_percent"
    )


DIM_MEDIA_HISTORY_SQL = f"""
WITH known AS (
  SELECT media_id, snapshot_date, channel,
         {", ".join(f"last_value(nullif({name}, '') IGNORE NULLS) OVER w AS {name}" for name in REPORTED)}
  FROM ({SNAPSHOT_HISTORY_SQL}) h WINDOW w AS (PARTITION BY media_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING)
), compared AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in ["channel", *REPORTED])} AS starts
  FROM known WINDOW w AS (PARTITION BY media_id ORDER BY snapshot_date)
)
SELECT media_id, snapshot_date AS valid_from, lead(snapshot_date) OVER (PARTITION BY media_id ORDER BY snapshot_date) AS valid_to,
       channel, {", ".join(REPORTED)}
FROM compared WHERE starts
"""

MEDIA_VERSION_ENGAGEMENT_SQL = f"""
SELECT h.media_id, h.valid_from, h.valid_to, h.channel, h.title, count(f.media_id) AS events, count(DISTINCT f.date) AS active_days,
       count(DISTINCT f.visitor_id) AS visitors, avg(f.watched_percent) AS mean_percent
FROM ({DIM_MEDIA_HISTORY_SQL}) h LEFT JOIN ({FACT_MEDIA_ENGAGEMENT_SQL}) f
  ON f.media_id = h.media_id AND f.date >= h.valid_from AND (h.valid_to IS NULL OR f.date < h.valid_to)
GROUP BY h.media_id, h.valid_from, h.valid_to, h.channel, h.title
"""
