"""Longer trends: weekly engagement, visitors who come back, shared audiences and renamed videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.model import DIM_MEDIA_SQL, FACT_MEDIA_ENGAGEMENT_SQL, SNAPSHOT_HISTORY_SQL


def weekly_channel_engagement(fact: DataFrame, dim_media: DataFrame) -> DataFrame:
    """Fact rows and distinct visitors per ISO week (by its Monday) and channel."""
    known = fact.where(F.col("date").isNotNull() & F.col("media_id").isNotNull())
    return (
        known.join(dim_media.select("media_id", "channel"), "media_id", "left")
        .groupBy(F.trunc("date", "week").alias("week_start"), "channel")
        .agg(F.count("*").alias("events"), F.count_distinct("visitor_id").alias("visitors"))
    )


def visitor_retention(fact: DataFrame) -> DataFrame:
    """Of each day's new visitors, how many were seen again 1 to 7 and 1 to 30 days later."""
    days = fact.where(F.col("visitor_id").isNotNull() & F.col("date").isNotNull()).select("visitor_id", "date").distinct()
    after = F.date_diff("date", F.min("date").over(Window.partitionBy("visitor_id")))
    seen = days.withColumn("after", after).groupBy("visitor_id").agg(
        F.min("date").alias("date"), F.min(F.when(F.col("after") > 0, F.col("after"))).alias("back_after")
    )
    return (
        seen.groupBy("date")
        .agg(
            F.count("*").alias("new_visitors"),
            F.count_if(F.col("back_after") <= 7).alias("returned_7"),
            F.count_if(F.col("back_after") <= 30).alias("returned_30"),
        )
        .select(
            "*",
            (F.col("returned_7") / F.col("new_visitors")).alias("share_7"),
            (F.col("returned_30") / F.col("new_visitors")).alias("share_30"),
        )
    )


def channel_audience_overlap(fact: DataFrame, dim_media: DataFrame) -> DataFrame:
    """Visitors that each two channels share, with the size of either audience.

    Each visitor's channels are gathered first: a visitor gives one row for
    each pair of their own channels, of which there are few.
    """
    channels = dim_media.where(F.col("channel").isNotNull()).select("media_id", "channel")
    audience = fact.where(F.col("visitor_id").isNotNull()).join(channels, "media_id").select("visitor_id", "channel").distinct()
    sizes = audience.groupBy("channel").agg(F.count("*").alias("visitors"))
    theirs = audience.groupBy("visitor_id").agg(F.collect_list("channel").alias("channels"))
    pairs = (
        theirs.select("channels", F.explode("channels").alias("channel_a"))
        .select("channel_a", F.explode("channels").alias("channel_b"))
        .where("channel_a < channel_b")
        .groupBy("channel_a", "channel_b")
        .agg(F.count("*").alias("shared_visitors"))
    )
    size_of = lambda side: sizes.select(F.col("channel").alias(f"channel_{side}"), F.col("visitors").alias(f"visitors_{side}"))
    return pairs.join(size_of("a"), "channel_a").join(size_of("b"), "channel_b").select(
        "channel_a", "channel_b", "visitors_a", "visitors_b", "shared_visitors"
    )


def title_changes(history: DataFrame) -> DataFrame:
    """Snapshots whose title differs from the video's previous one; missing titles are passed over."""
    order = Window.partitionBy("media_id").orderBy("snapshot_date")
    titled = history.where(F.col("title") != "").select(
        "media_id",
        "snapshot_date",
        F.lag("snapshot_date").over(order).alias("previous_date"),
        F.lag("title").over(order).alias("previous_title"),
        "title",
    )
    return titled.where(F.col("previous_title") != F.col("title"))


WEEKLY_CHANNEL_ENGAGEMENT_SQL = f"""
SELECT CAST(date_trunc('week', f.date) AS DATE) AS week_start, d.channel, count(*) AS events, count(DISTINCT f.visitor_id) AS visitors
FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f LEFT JOIN ({DIM_MEDIA_SQL}) d ON f.media_id = d.media_id
WHERE f.date IS NOT NULL AND f.media_id IS NOT NULL GROUP BY 1, 2
"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT visitor_id, date FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f WHERE visitor_id IS NOT NULL AND date IS NOT NULL),
firsts AS (SELECT visitor_id, min(date) AS first_date FROM days GROUP BY visitor_id),
seen AS (
  SELECT f.visitor_id, f.first_date, max(d.date - f.first_date BETWEEN 1 AND 7) AS in_7, max(d.date - f.first_date BETWEEN 1 AND 30) AS in_30
  FROM firsts f JOIN days d ON f.visitor_id = d.visitor_id GROUP BY 1, 2
)
SELECT first_date AS date, count(*) AS new_visitors, count(*) FILTER (WHERE in_7) AS returned_7, count(*) FILTER (WHERE in_30) AS returned_30,
       count(*) FILTER (WHERE in_7) / count(*) AS share_7, count(*) FILTER (WHERE in_30) / count(*) AS share_30
FROM seen GROUP BY first_date
"""

CHANNEL_AUDIENCE_OVERLAP_SQL = f"""
WITH audience AS (
  SELECT DISTINCT d.channel, f.visitor_id FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f JOIN ({DIM_MEDIA_SQL}) d ON f.media_id = d.media_id
  WHERE f.visitor_id IS NOT NULL AND d.channel IS NOT NULL
), sizes AS (SELECT channel, count(*) AS n FROM audience GROUP BY channel)
SELECT a.channel AS channel_a, b.channel AS channel_b, any_value(x.n) AS visitors_a, any_value(y.n) AS visitors_b, count(*) AS shared_visitors
FROM audience a JOIN audience b ON a.visitor_id = b.visitor_id AND a.channel < b.channel
JOIN sizes x ON x.channel = a.channel JOIN sizes y ON y.channel = b.channel GROUP BY 1, 2
"""

TITLE_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT media_id, snapshot_date, lag(snapshot_date) OVER w AS previous_date, lag(title) OVER w AS previous_title, title
  FROM ({SNAPSHOT_HISTORY_SQL}) h WHERE title <> '' WINDOW w AS (PARTITION BY media_id ORDER BY snapshot_date)
) WHERE previous_title <> title
"""
