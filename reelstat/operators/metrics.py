"""Dashboard metrics over one star-schema build.

Channel results read ``dim_media`` (one row per video, so statistics are never
summed across days). Country results count ``dim_visitor`` rows, so each
visitor counts once, placed by the country of their latest event. Daily and
watch-depth results count fact rows. Joins to ``dim_media`` are plain equi-joins;
adaptive execution broadcasts the dimension when its measured size is under
the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.display import thousands
from reelstat.operators.model import DIM_MEDIA_SQL, DIM_VISITOR_SQL, FACT_MEDIA_ENGAGEMENT_SQL

HISTOGRAM_BINS = 20


def plays_by_channel(dim_media: DataFrame) -> DataFrame:
    return dim_media.groupBy("channel").agg(
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("play_count")
    )


def play_rate_by_channel(dim_media: DataFrame) -> DataFrame:
    return dim_media.groupBy("channel").agg(F.avg("play_rate").alias("play_rate"))


def hours_share_by_channel(dim_media: DataFrame) -> DataFrame:
    """Hours per channel and the channel's share of all hours.

    The share divides by a window total over the per-channel rows, which number
    as many as there are distinct channels.
    """
    per_channel = dim_media.groupBy("channel").agg(
        F.coalesce(F.sum("hours_watched"), F.lit(0.0)).alias("hours_watched")
    )
    total = F.sum("hours_watched").over(Window.partitionBy())
    return per_channel.select(
        "channel",
        "hours_watched",
        F.when(total != 0, F.col("hours_watched") / total).alias("share"),
    )


def visitors_by_country(dim_visitor: DataFrame) -> DataFrame:
    return (
        dim_visitor.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


def top_countries(dim_visitor: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most visitors; ties broken by country text."""
    order = [F.desc("visitors"), F.asc("country")]
    top = visitors_by_country(dim_visitor).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country",
        "visitors",
    )


def daily_engagement(fact: DataFrame, dim_media: DataFrame) -> DataFrame:
    """Fact rows per event day and video, labelled with the video's channel."""
    daily = (
        fact.where(F.col("date").isNotNull() & F.col("media_id").isNotNull())
        .groupBy("date", "media_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        daily.join(dim_media.select("media_id", "channel"), "media_id", "left")
        .select("date", "media_id", "events", "channel")
        .orderBy("date", "media_id")
    )


def channel_daily_engagement(daily: DataFrame) -> DataFrame:
    return daily.groupBy("date", "channel").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count_distinct("media_id").alias("videos"),
    )


def watch_bin(x):
    """Histogram bin of a watch percentage: floor(x * 20) clamped to 0..19."""
    scaled = F.least(F.greatest(x * F.lit(float(HISTOGRAM_BINS)), F.lit(0.0)), F.lit(HISTOGRAM_BINS - 1.0))
    return F.floor(scaled).cast("int")


def watch_histogram(fact: DataFrame) -> DataFrame:
    used = fact.where(F.col("media_id").isNotNull() & F.col("watched_percent").isNotNull())
    return (
        used.groupBy("media_id", watch_bin(F.col("watched_percent")).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "media_id",
            "bin",
            (F.col("bin") / F.lit(float(HISTOGRAM_BINS))).alias("bin_lo"),
            ((F.col("bin") + 1) / F.lit(float(HISTOGRAM_BINS))).alias("bin_hi"),
            "n",
        )
    )


KPI_COLUMNS = ["total_plays", "unique_visitors", "hours_watched", "engagement_events", "countries_reached"]


def kpi_summary(dim_media: DataFrame, dim_visitor: DataFrame, fact: DataFrame) -> DataFrame:
    """Exactly one row of headline numbers with display text.

    Each table is reduced to one row on its own, then the three one-row results
    are combined by a union and a final aggregate.
    """
    media = dim_media.agg(
        F.sum("play_count").alias("total_plays"), F.sum("hours_watched").alias("hours_sum")
    )
    visitors = dim_visitor.agg(
        F.count(F.lit(1)).alias("unique_visitors"),
        F.count_distinct("country").alias("countries_reached"),
    )
    events = fact.agg(F.count(F.lit(1)).alias("engagement_events"))
    combined = media.unionByName(visitors, allowMissingColumns=True).unionByName(
        events, allowMissingColumns=True
    )
    numbers = combined.agg(
        F.coalesce(F.max("total_plays"), F.lit(0)).cast("bigint").alias("total_plays"),
        F.coalesce(F.max("unique_visitors"), F.lit(0)).cast("bigint").alias("unique_visitors"),
        F.coalesce(F.max("hours_sum"), F.lit(0.0)).cast("bigint").alias("hours_watched"),
        F.coalesce(F.max("engagement_events"), F.lit(0)).cast("bigint").alias("engagement_events"),
        F.coalesce(F.max("countries_reached"), F.lit(0)).cast("bigint").alias("countries_reached"),
    )
    return numbers.select(*KPI_COLUMNS, *[thousands(F.col(c)).alias(f"{c}_text") for c in KPI_COLUMNS])


def watch_depth(df: DataFrame, *group: str, count_videos: bool = False) -> DataFrame:
    """Sessions, measured rows, mean percentage and completion per group of fact rows."""
    wp = F.col("watched_percent")
    aggs = [F.count_distinct("media_id").alias("videos")] if count_videos else []
    aggs += [
        F.count(F.lit(1)).alias("sessions"),
        F.count(wp).alias("measured"),
        F.avg(wp).alias("mean_percent"),
        F.count_if(wp >= 1).alias("completed"),
    ]
    out = df.groupBy(*group).agg(*aggs)
    return out.withColumn(
        "completion_rate",
        F.when(F.col("measured") > 0, F.col("completed") / F.col("measured")),
    )


def watch_depth_by_video(fact: DataFrame) -> DataFrame:
    return watch_depth(fact.where(F.col("media_id").isNotNull()), "media_id")


def watch_depth_by_channel(fact: DataFrame, dim_media: DataFrame) -> DataFrame:
    labelled = fact.where(F.col("media_id").isNotNull()).join(
        dim_media.select("media_id", "channel"), "media_id", "left"
    )
    return watch_depth(labelled, "channel", count_videos=True)


def country_engagement_by_channel(fact: DataFrame, dim_visitor: DataFrame, dim_media: DataFrame) -> DataFrame:
    """Fact rows and distinct visitors per channel and visitor country.

    The fact meets the visitor dimension in a shuffle join on ``visitor_id``;
    adaptive skew handling splits a visitor key that holds many fact rows.
    """
    labelled = fact.join(dim_visitor.select("visitor_id", "country"), "visitor_id", "left").join(
        dim_media.select("media_id", "channel"), "media_id", "left"
    )
    return labelled.groupBy("channel", "country").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("visitor_id").alias("visitors")
    )


def new_vs_returning_visitors(fact: DataFrame) -> DataFrame:
    """Daily visitors split into first-time and returning ones across all videos.

    Visitor days are reduced with map-side aggregation first, so the window that
    finds each visitor's first day sees at most one row per visitor and day.
    """
    days = (
        fact.where(F.col("visitor_id").isNotNull() & F.col("date").isNotNull())
        .select("visitor_id", "date")
        .distinct()
    )
    first = F.min("date").over(Window.partitionBy("visitor_id"))
    flagged = days.withColumn("is_new", F.col("date") == first)
    return (
        flagged.groupBy("date")
        .agg(F.count(F.lit(1)).alias("visitors"), F.count_if("is_new").alias("new_visitors"))
        .withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors"))
    )


def video_freshness(registry: DataFrame, fact: DataFrame, as_of: str, max_days: int = 30) -> DataFrame:
    latest = fact.where(F.col("date").isNotNull()).groupBy("media_id").agg(F.max("date").alias("latest_date"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("latest_date"))
    return (
        registry.select("media_id", "channel")
        .join(latest, "media_id", "left")
        .select(
            "media_id",
            "channel",
            "latest_date",
            age.alias("age_days"),
            (F.col("latest_date").isNull() | (age > max_days)).alias("stale"),
        )
    )


# DuckDB statements of the metrics.

PLAYS_BY_CHANNEL_SQL = f"""
SELECT channel, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count
FROM ({DIM_MEDIA_SQL}) d GROUP BY channel
"""

PLAY_RATE_BY_CHANNEL_SQL = f"""
SELECT channel, avg(play_rate) AS play_rate FROM ({DIM_MEDIA_SQL}) d GROUP BY channel
"""

HOURS_SHARE_BY_CHANNEL_SQL = f"""
SELECT channel, hours_watched,
       CASE WHEN sum(hours_watched) OVER () <> 0 THEN hours_watched / sum(hours_watched) OVER () END AS share
FROM (SELECT channel, coalesce(sum(hours_watched), 0.0) AS hours_watched FROM ({DIM_MEDIA_SQL}) d GROUP BY channel)
"""

VISITORS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS visitors FROM ({DIM_VISITOR_SQL}) v
WHERE country IS NOT NULL GROUP BY country
"""

TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY visitors DESC, country ASC) AS INTEGER) AS rank, country, visitors
FROM ({VISITORS_BY_COUNTRY_SQL}) c
ORDER BY visitors DESC, country ASC LIMIT 10
"""

DAILY_ENGAGEMENT_SQL = f"""
SELECT f.date, f.media_id, f.events, d.channel FROM (
  SELECT date, media_id, count(*) AS events FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) x
  WHERE date IS NOT NULL AND media_id IS NOT NULL GROUP BY date, media_id
) f LEFT JOIN ({DIM_MEDIA_SQL}) d ON f.media_id = d.media_id
ORDER BY f.date, f.media_id
"""

CHANNEL_DAILY_ENGAGEMENT_SQL = f"""
SELECT date, channel, CAST(sum(events) AS BIGINT) AS events, count(DISTINCT media_id) AS videos
FROM ({DAILY_ENGAGEMENT_SQL}) d GROUP BY date, channel
"""

WATCH_HISTOGRAM_SQL = f"""
SELECT media_id, bin, bin / 20.0 AS bin_lo, (bin + 1) / 20.0 AS bin_hi, count(*) AS n FROM (
  SELECT media_id, CAST(floor(least(greatest(watched_percent * 20.0, 0.0), 19.0)) AS INTEGER) AS bin
  FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f
  WHERE media_id IS NOT NULL AND watched_percent IS NOT NULL
) GROUP BY media_id, bin
"""

KPI_SUMMARY_SQL = f"""
WITH n AS (
  SELECT
    (SELECT CAST(coalesce(sum(play_count), 0) AS BIGINT) FROM ({DIM_MEDIA_SQL}) a) AS total_plays,
    (SELECT count(*) FROM ({DIM_VISITOR_SQL}) b) AS unique_visitors,
    (SELECT CAST(trunc(coalesce(sum(hours_watched), 0)) AS BIGINT) FROM ({DIM_MEDIA_SQL}) c) AS hours_watched,
    (SELECT count(*) FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) d) AS engagement_events,
    (SELECT count(DISTINCT country) FROM ({DIM_VISITOR_SQL}) e) AS countries_reached
)
SELECT total_plays, unique_visitors, hours_watched, engagement_events, countries_reached,
  format('{{:,}}', total_plays) AS total_plays_text,
  format('{{:,}}', unique_visitors) AS unique_visitors_text,
  format('{{:,}}', hours_watched) AS hours_watched_text,
  format('{{:,}}', engagement_events) AS engagement_events_text,
  format('{{:,}}', countries_reached) AS countries_reached_text
FROM n
"""

_WATCH_DEPTH_AGGS = """count(*) AS sessions, count(watched_percent) AS measured,
  avg(watched_percent) AS mean_percent, count(*) FILTER (WHERE watched_percent >= 1) AS completed"""

WATCH_DEPTH_BY_VIDEO_SQL = f"""
SELECT *, CASE WHEN measured > 0 THEN completed / measured END AS completion_rate FROM (
  SELECT media_id, {_WATCH_DEPTH_AGGS} FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f
  WHERE media_id IS NOT NULL GROUP BY media_id)
"""

WATCH_DEPTH_BY_CHANNEL_SQL = f"""
SELECT *, CASE WHEN measured > 0 THEN completed / measured END AS completion_rate FROM (
  SELECT d.channel, count(DISTINCT f.media_id) AS videos, {_WATCH_DEPTH_AGGS}
  FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f LEFT JOIN ({DIM_MEDIA_SQL}) d ON f.media_id = d.media_id
  WHERE f.media_id IS NOT NULL GROUP BY d.channel)
"""

COUNTRY_ENGAGEMENT_BY_CHANNEL_SQL = f"""
SELECT d.channel, v.country, count(*) AS events, count(DISTINCT f.visitor_id) AS visitors
FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f
LEFT JOIN ({DIM_VISITOR_SQL}) v ON f.visitor_id = v.visitor_id
LEFT JOIN ({DIM_MEDIA_SQL}) d ON f.media_id = d.media_id
GROUP BY d.channel, v.country
"""

NEW_VS_RETURNING_VISITORS_SQL = f"""
WITH days AS (
  SELECT DISTINCT visitor_id, date FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f
  WHERE visitor_id IS NOT NULL AND date IS NOT NULL
), firsts AS (SELECT visitor_id, min(date) AS first_date FROM days GROUP BY visitor_id)
SELECT d.date, count(*) AS visitors, count(*) FILTER (WHERE d.date = f.first_date) AS new_visitors,
       count(*) - count(*) FILTER (WHERE d.date = f.first_date) AS returning_visitors
FROM days d JOIN firsts f USING (visitor_id) GROUP BY d.date
"""

VIDEO_FRESHNESS_SQL = f"""
SELECT r.media_id, r.channel, l.latest_date,
       CAST(DATE '2026-04-15' - l.latest_date AS INTEGER) AS age_days,
       (l.latest_date IS NULL OR DATE '2026-04-15' - l.latest_date > 30) AS stale
FROM media_registry r LEFT JOIN (
  SELECT media_id, max(date) AS latest_date FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) f
  WHERE date IS NOT NULL GROUP BY media_id
) l ON r.media_id = l.media_id
"""
