"""Stored statistics and details API responses, read as per-video lookups.

Each request attempt is stored with its HTTP status and body. The usable
response for a video, run day and endpoint is the newest status-200 attempt
whose body is a JSON object with at least one key; failures, timeouts and
empty objects are skipped. Fields are read with ``from_json`` into a map of
texts, so whole and decimal numbers, explicit nulls, extra and nested keys are
all handled without inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.operators.latest import greatest_per_key

STATS_FIELDS = {
    "play_count": "bigint",
    "play_rate": "double",
    "hours_watched": "double",
    "engagement": "double",
    "visitors": "bigint",
}
DETAILS_FIELDS = ["name", "url", "created", "hashed_id"]

LOOKUP_COLUMNS = ["media_id", "run_date", "endpoint", "ok", *STATS_FIELDS, *DETAILS_FIELDS]

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())


def _number(text, to: str):
    """A JSON number given as text (whole or decimal) in the requested type."""
    decimal = text.try_cast("double")
    if to == "bigint":
        return F.coalesce(text.try_cast("bigint"), decimal.try_cast("bigint"))
    return decimal


def usable_responses(responses: DataFrame) -> DataFrame:
    """The chosen response per (media_id, run_date, endpoint) with its fields map."""
    candidates = responses.where(F.col("status") == 200).where(
        F.size(F.json_object_keys(F.col("body"))) >= 1
    )
    chosen = greatest_per_key(
        candidates, ["media_id", "run_date", "endpoint"], ["requested_at", "fetch_id"], ["body"]
    )
    return chosen.withColumn("fields", F.from_json(F.col("body"), _TEXT_MAP))


def media_lookup(responses: DataFrame) -> DataFrame:
    """One row per (media_id, run_date, endpoint) with the usable response's fields."""
    groups = responses.select("media_id", "run_date", "endpoint").distinct()
    chosen = usable_responses(responses).select("media_id", "run_date", "endpoint", "fields")
    joined = groups.join(chosen, ["media_id", "run_date", "endpoint"], "left")
    is_stats = F.col("endpoint") == "stats"
    is_details = F.col("endpoint") == "details"
    stat_cols = [
        F.when(is_stats, _number(F.col("fields")[k], t)).cast(t).alias(k) for k, t in STATS_FIELDS.items()
    ]
    detail_cols = [F.when(is_details, F.col("fields")[k]).alias(k) for k in DETAILS_FIELDS]
    return joined.select(
        "media_id",
        "run_date",
        "endpoint",
        F.col("fields").isNotNull().alias("ok"),
        *stat_cols,
        *detail_cols,
    )


def snapshot_records(registry: DataFrame, lookups: DataFrame) -> DataFrame:
    """One snapshot per registered video and run day with usable statistics.

    Details are optional: a missing or failed details lookup leaves empty text;
    absent or null statistics become 0.
    """
    stats = lookups.where((F.col("endpoint") == "stats") & F.col("ok")).select(
        "media_id", "run_date", *STATS_FIELDS
    )
    details = lookups.where((F.col("endpoint") == "details") & F.col("ok")).select(
        "media_id", "run_date", *DETAILS_FIELDS
    )
    joined = (
        stats.join(registry.select("media_id", "channel"), "media_id", "inner")
        .join(details, ["media_id", "run_date"], "left")
    )
    return joined.select(
        "media_id",
        F.col("run_date").alias("snapshot_date"),
        "channel",
        F.coalesce(F.col("name"), F.lit("")).alias("title"),
        F.coalesce(F.col("url"), F.lit("")).alias("url"),
        F.coalesce(F.col("created"), F.lit("")).alias("created_at"),
        F.coalesce(F.col("hashed_id"), F.lit("")).alias("hashed_id"),
        *[F.coalesce(F.col(k), F.lit(0).cast(t)).cast(t).alias(k) for k, t in STATS_FIELDS.items()],
    )


def utc_date(instant):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def snapshot_gaps(registry: DataFrame, responses: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """Registered videos without usable statistics on a run day, with the reason.

    Run days are the distinct ``run_date`` values of ``responses``; the caller
    passes their range. Each video's candidate days are generated from its
    registration day with ``sequence`` and matched to the run days with an
    equi-join, so no pairing of unrelated rows is ever formed.
    """
    run_days = responses.select("run_date").distinct()
    start = F.greatest(utc_date(F.col("registered_at")), F.lit(first_run).cast("date"))
    candidates = registry.where(start <= F.lit(last_run).cast("date")).select(
        "media_id",
        "channel",
        F.explode(F.sequence(start, F.lit(last_run).cast("date"))).alias("run_date"),
    ).join(run_days, "run_date", "left_semi")
    stats = responses.where(F.col("endpoint") == "stats")
    usable = (F.col("status") == 200) & (F.size(F.json_object_keys(F.col("body"))) >= 1)
    per_day = stats.groupBy("media_id", "run_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 200).alias("ok_status"),
        F.count_if(usable).alias("usable"),
    )
    joined = candidates.join(per_day, ["media_id", "run_date"], "left")
    reason = (
        F.when(F.col("requests").isNull(), F.lit("no_request"))
        .when(F.col("ok_status") == 0, F.lit("failed"))
        .when(F.col("usable") == 0, F.lit("empty"))
    )
    return joined.select("media_id", "run_date", "channel", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# DuckDB statements of the response lookups.

_USABLE_SQL = (
    "status = 200 AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
    "THEN len(json_keys(body)) >= 1 ELSE false END"
)


def _field_sql(key: str, to: str) -> str:
    value = f"u.body ->> '{key}'"
    if to == "bigint":
        return f"CASE WHEN g.endpoint = 'stats' THEN coalesce(try_cast({value} AS BIGINT), CAST(trunc(try_cast({value} AS DOUBLE)) AS BIGINT)) END AS {key}"
    return f"CASE WHEN g.endpoint = 'stats' THEN try_cast({value} AS DOUBLE) END AS {key}"


MEDIA_LOOKUP_SQL = f"""
WITH u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id, run_date, endpoint ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM media_responses WHERE {_USABLE_SQL}) WHERE rn = 1
), g AS (SELECT DISTINCT media_id, run_date, endpoint FROM media_responses)
SELECT g.media_id, g.run_date, g.endpoint, u.body IS NOT NULL AS ok,
  {", ".join(_field_sql(k, t) for k, t in STATS_FIELDS.items())},
  {", ".join(f"CASE WHEN g.endpoint = 'details' THEN u.body ->> '{k}' END AS {k}" for k in DETAILS_FIELDS)}
FROM g LEFT JOIN u ON g.media_id = u.media_id AND g.run_date = u.run_date AND g.endpoint = u.endpoint
"""

SNAPSHOT_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT run_date FROM media_responses),
c AS (SELECT r.media_id, r.channel, d.run_date FROM media_registry r
      JOIN days d ON d.run_date >= CAST(timezone('UTC', r.registered_at) AS DATE)),
s AS (SELECT media_id, run_date, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS ok_status,
             count(*) FILTER (WHERE {_USABLE_SQL}) AS usable
      FROM media_responses WHERE endpoint = 'stats' GROUP BY media_id, run_date)
SELECT * FROM (
  SELECT c.media_id, c.run_date, c.channel,
         CASE WHEN s.requests IS NULL THEN 'no_request' WHEN s.ok_status = 0 THEN 'failed'
              WHEN s.usable = 0 THEN 'empty' END AS reason
  FROM c LEFT JOIN s ON c.media_id = s.media_id AND c.run_date = s.run_date
) WHERE reason IS NOT NULL
"""

MEDIA_SNAPSHOT_RECORDS_SQL = f"""
WITH l AS ({MEDIA_LOOKUP_SQL})
SELECT s.media_id, s.run_date AS snapshot_date, r.channel,
  coalesce(d.name, '') AS title, coalesce(d.url, '') AS url, coalesce(d.created, '') AS created_at,
  coalesce(d.hashed_id, '') AS hashed_id,
  coalesce(s.play_count, 0) AS play_count, coalesce(s.play_rate, 0) AS play_rate,
  coalesce(s.hours_watched, 0) AS hours_watched, coalesce(s.engagement, 0) AS engagement,
  coalesce(s.visitors, 0) AS visitors
FROM l s JOIN media_registry r ON s.media_id = r.media_id
LEFT JOIN l d ON d.endpoint = 'details' AND d.ok AND d.media_id = s.media_id AND d.run_date = s.run_date
WHERE s.endpoint = 'stats' AND s.ok
"""
