"""What each landing day changed in the engagement fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.model import TYPED_EVENTS_SQL
from reelstat.schemas import FACT_KEYS


def fact_change_feed(typed: DataFrame) -> DataFrame:
    """One row per landing day and fact key that the day added or raised.

    Applied day by day to an empty table, the rows give the fact over all
    events. A key's events of a day are reduced to their maximum before the
    window, which then holds one row for each of the key's landing days.
    """
    daily = typed.groupBy("ingest_date", "media_id", "visitor_id", F.col("event_date").alias("date")).agg(F.max("watched_percent").alias("landed"))
    order = Window.partitionBy(*FACT_KEYS).orderBy("ingest_date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = daily.withColumn("previous_percent", F.max("landed").over(before)).withColumn("first", F.row_number().over(order) == 1)
    raised = F.col("landed").isNotNull() & (F.col("previous_percent").isNull() | (F.col("landed") > F.col("previous_percent")))
    return known.where(F.col("first") | raised).select(
        "ingest_date",
        *FACT_KEYS,
        F.when(F.col("first"), "insert").otherwise("update").alias("change"),
        "previous_percent",
        F.col("landed").alias("watched_percent"),
    )


FACT_CHANGE_FEED_SQL = f"""
WITH t AS ({TYPED_EVENTS_SQL}),
d AS (SELECT ingest_date, media_id, visitor_id, event_date AS date, max(watched_percent) AS landed FROM t GROUP BY ALL),
b AS (SELECT *, max(landed) OVER (PARTITION BY media_id, visitor_id, date ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_percent,
             row_number() OVER (PARTITION BY media_id, visitor_id, date ORDER BY ingest_date) AS n FROM d)
SELECT ingest_date, media_id, visitor_id, date, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change, previous_percent, landed AS watched_percent
FROM b WHERE n = 1 OR landed > previous_percent OR (previous_percent IS NULL AND landed IS NOT NULL)
"""
