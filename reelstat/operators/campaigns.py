"""Engagement by campaign, read from the address of the page that embedded the video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The character that stands for undecodable bytes, and how it is itself escaped.
_REPLACEMENT, _ESCAPED_REPLACEMENT = "�", "(?i)%EF%BF%BD|�"


def url_parameter(url: Column, name: str) -> Column:
    """The decoded value of the first query parameter called ``name``; null without one.

    A value with a broken escape, or whose bytes are not UTF-8, stays as written.
    """
    query = F.when(F.contains(url, F.lit("?")), F.substring_index(F.regexp_replace(url, r"^[^?]*\?", ""), "#", 1))
    parts = F.filter(F.split(query, "&"), lambda part: F.startswith(part, F.lit(f"{name}=")))
    written = F.substring(F.get(parts, F.lit(0)), len(name) + 2, 2**31 - 1)
    decoded = F.try_url_decode(written)
    replaced = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    readable = ~written.rlike("%(?![0-9A-Fa-f]{2})") & (replaced(decoded, _REPLACEMENT) == replaced(written, _ESCAPED_REPLACEMENT))
    return F.when(readable, decoded).otherwise(written)


def campaign_engagement(events: DataFrame) -> DataFrame:
    """Distinct viewing sessions, visitors and completed sessions per source and campaign.

    Views from pages without campaign parameters form a group of their own.
    Repeated events change nothing.
    """
    complete = (F.col("percent_viewed") >= 1) & ~F.isnan("percent_viewed")
    return (
        events.select(
            url_parameter(F.col("embed_url"), "utm_source").alias("utm_source"),
            url_parameter(F.col("embed_url"), "utm_campaign").alias("utm_campaign"),
            "event_key",
            "visitor_key",
            F.when(complete, F.col("event_key")).alias("completed_key"),
        )
        .groupBy("utm_source", "utm_campaign")
        .agg(
            F.count_distinct("event_key").alias("events"),
            F.count_distinct("visitor_key").alias("visitors"),
            F.count_distinct("completed_key").alias("completed"),
        )
    )


def _parameter_sql(name: str) -> str:
    query = "split_part(substr(embed_url, instr(embed_url, '?') + 1), '#', 1)"
    part = f"list_filter(string_split({query}, '&'), lambda part: starts_with(part, '{name}='))[1]"
    return f"CASE WHEN instr(embed_url, '?') > 0 THEN url_decode(replace(substr({part}, {len(name) + 2}), '+', ' ')) END"


#: Holds where every escape can be decoded.
CAMPAIGN_ENGAGEMENT_SQL = f"""
SELECT {_parameter_sql("utm_source")} AS utm_source, {_parameter_sql("utm_campaign")} AS utm_campaign,
       count(DISTINCT event_key) AS events, count(DISTINCT visitor_key) AS visitors,
       count(DISTINCT event_key) FILTER (WHERE percent_viewed >= 1 AND NOT isnan(percent_viewed)) AS completed
FROM view_events GROUP BY 1, 2
"""
