"""Stored pages of the paged events API, turned into event rows.

A pull reads one video's pages 1, 2, 3 and on, 100 records each, until a page
holds an empty array; a short page does not end it. Every request attempt is
stored, so a page's content is its lowest-numbered status-200 attempt, and
failed or timed-out attempts are ignored. A pull that never reaches its empty
page, or misses a successful attempt for an earlier page, has failed and lands
nothing.

The plan keeps page bodies to one shuffle: the best attempt per page is chosen
with an aggregation keyed by (pull_id, page), which spreads a long pull over
many tasks; the per-pull verdict is a small aggregate without bodies, joined
back by ``pull_id`` (adaptive execution broadcasts it when it is small and
splits a skewed pull otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.schemas import PAGE_EVENT

PAGE_ARRAY = T.ArrayType(PAGE_EVENT)

PAGED_EVENT_COLUMNS = [
    "pull_id",
    "media_id",
    "run_date",
    "page",
    "position",
    *[f.name for f in PAGE_EVENT.fields],
]


def page_contents(pages: DataFrame) -> DataFrame:
    """One row per (pull_id, page) that has a status-200 attempt, with its content.

    ``records`` is the number of array elements, null when the body is not a
    JSON array.
    """
    # Pages count from 1. Filtering here, not in what follows, lets readers of the contents share one shuffle.
    ok = pages.where((F.col("status") == 200) & (F.col("page") > 0))
    best = ok.groupBy("pull_id", "page").agg(
        F.min(F.struct("attempt", "body", "media_id", "run_date")).alias("_b")
    )
    return best.select(
        "pull_id",
        "page",
        F.col("_b.media_id").alias("media_id"),
        F.col("_b.run_date").alias("run_date"),
        F.col("_b.body").alias("body"),
        F.json_array_length("_b.body").alias("records"),
    )


def _pull_ends(contents: DataFrame) -> DataFrame:
    """``pull_id, end_page, missing_page`` of each pull that has any page with content.

    ``end_page`` is the first page whose content is an empty array, and
    ``missing_page`` the first page without content. Page numbers are compared
    with their place in the pull, so only numbers are sorted, not bodies.
    """
    in_order = Window.partitionBy("pull_id").orderBy("page")
    numbered = contents.select(
        "pull_id", "page", (F.col("records") == 0).alias("empty"), F.row_number().over(in_order).alias("place")
    )
    return numbered.groupBy("pull_id").agg(
        F.min(F.when(F.col("empty"), F.col("page"))).alias("end_page"),
        (F.count_if(F.col("page") == F.col("place")) + 1).cast("int").alias("missing_page"),
    )


def pull_outcomes(pages: DataFrame) -> DataFrame:
    """One row per pull: whether it succeeded, where it ended or which page failed.

    ``end_page`` is the first page whose content is an empty array. A pull
    succeeded when it has one and every page before it has content.
    ``failed_page`` names the first page without a status-200 attempt, which
    is the page after the last one stored when the pull simply stops.
    """
    requested = pages.groupBy("pull_id").agg(F.first("media_id").alias("media_id"), F.first("run_date").alias("run_date"))
    succeeded = F.coalesce(F.col("end_page") < F.col("missing_page"), F.lit(False))
    return requested.join(_pull_ends(page_contents(pages)), "pull_id", "left").select(
        "pull_id",
        "media_id",
        "run_date",
        succeeded.alias("succeeded"),
        "end_page",
        F.when(~succeeded, F.coalesce("missing_page", F.lit(1))).alias("failed_page"),
    )


def paged_event_source(pages: DataFrame) -> DataFrame:
    """Event rows of every successful pull, one per array element before its end."""
    contents = page_contents(pages)
    ends = _pull_ends(contents).where("end_page < missing_page").select("pull_id", "end_page")
    kept = contents.join(ends, "pull_id").where(F.col("page") < F.col("end_page"))
    # An object is no page of events, though it would parse as an array of one.
    elements = kept.where(F.col("records").isNotNull()).select(
        "pull_id",
        "media_id",
        "run_date",
        "page",
        F.posexplode(F.from_json("body", PAGE_ARRAY)).alias("_pos", "_e"),
    )
    return elements.select(
        "pull_id",
        "media_id",
        "run_date",
        "page",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col(f"_e.{f.name}").alias(f.name) for f in PAGE_EVENT.fields],
    )


def failed_pulls(pages: DataFrame) -> DataFrame:
    """Pulls that landed nothing, with the page that failed."""
    return pull_outcomes(pages).where(~F.col("succeeded")).drop("succeeded", "end_page")


def page_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Attempts, failures, rate limiting and records delivered per requested page."""
    status = F.col("status")
    stats = pages.groupBy("pull_id", "page").agg(
        F.first("media_id").alias("media_id"),
        F.first("run_date").alias("run_date"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status.isNull() | (status != 200)).alias("failed_attempts"),
        F.count_if(status == 429).alias("rate_limited"),
        F.coalesce(F.bool_or(status == 200), F.lit(False)).alias("ok"),
        F.max_by(status, F.col("attempt")).alias("last_status"),
    )
    records = page_contents(pages).select("pull_id", "page", "records")
    return stats.join(records, ["pull_id", "page"], "left").select(
        "pull_id",
        "media_id",
        "run_date",
        "page",
        "attempts",
        "failed_attempts",
        "rate_limited",
        "ok",
        F.col("records").cast("int").alias("records"),
        "last_status",
    )


# DuckDB statements of the page results.

_BEST_PAGE_SQL = """
SELECT pull_id, page, media_id, run_date, body,
       CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END AS records
FROM (SELECT *, row_number() OVER (PARTITION BY pull_id, page ORDER BY attempt) AS rn
      FROM event_pages WHERE status = 200) WHERE rn = 1
"""

_GOOD_PULLS_SQL = f"""
WITH c AS ({_BEST_PAGE_SQL}),
e AS (SELECT pull_id, min(page) FILTER (WHERE records = 0) AS end_page FROM c GROUP BY pull_id)
SELECT e.pull_id, e.end_page FROM e JOIN c USING (pull_id)
WHERE e.end_page IS NOT NULL
GROUP BY e.pull_id, e.end_page
HAVING count(*) FILTER (WHERE c.page < e.end_page) = e.end_page - 1
"""

PAGED_EVENT_SOURCE_SQL = f"""
WITH c AS ({_BEST_PAGE_SQL}), g AS ({_GOOD_PULLS_SQL}),
x AS (
  SELECT c.pull_id, c.media_id, c.run_date, c.page, CAST(u.i AS INTEGER) AS position,
         CAST(c.body AS JSON) -> CAST(u.i - 1 AS BIGINT) AS e
  FROM c JOIN g ON c.pull_id = g.pull_id AND c.page < g.end_page,
       LATERAL (SELECT unnest(range(1, c.records + 1)) AS i) u
)
SELECT pull_id, media_id, run_date, page, position,
  e ->> 'event_key' AS event_key, e ->> 'visitor_key' AS visitor_key, e ->> 'received_at' AS received_at,
  CAST(e ->> 'percent_viewed' AS DOUBLE) AS percent_viewed, e ->> 'ip' AS ip, e ->> 'country' AS country,
  e ->> 'region' AS region, e ->> 'city' AS city, CAST(e ->> 'lat' AS DOUBLE) AS lat,
  CAST(e ->> 'lon' AS DOUBLE) AS lon, e ->> 'embed_url' AS embed_url, e ->> 'user_agent' AS user_agent
FROM x
"""

PAGE_FETCH_OUTCOMES_SQL = f"""
WITH s AS (
  SELECT pull_id, page, any_value(media_id) AS media_id, any_value(run_date) AS run_date, count(*) AS attempts,
    count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed_attempts,
    count(*) FILTER (WHERE status = 429) AS rate_limited,
    coalesce(bool_or(status = 200), false) AS ok,
    arg_max_null(status, attempt) AS last_status
  FROM event_pages GROUP BY pull_id, page
)
SELECT s.pull_id, s.media_id, s.run_date, s.page, s.attempts, s.failed_attempts, s.rate_limited, s.ok,
       c.records, s.last_status
FROM s LEFT JOIN ({_BEST_PAGE_SQL}) c ON s.pull_id = c.pull_id AND s.page = c.page
"""
