"""Declared schemas of the inputs and outputs.

Raw inputs are read with these schemas instead of inference, so whole-number
percentages stay doubles and all-null fields keep their types.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEVICE = T.StructType(
    [
        T.StructField("browser", T.StringType()),
        T.StructField("browser_version", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("mobile", T.BooleanType()),
    ]
)

# Raw viewing event as landed: the payload fields plus the video it was pulled
# for and the UTC day it was landed.
VIEW_EVENT = T.StructType(
    [
        T.StructField("event_key", T.StringType()),
        T.StructField("media_id", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("visitor_key", T.StringType()),
        T.StructField("received_at", T.StringType()),
        T.StructField("percent_viewed", T.DoubleType()),
        T.StructField("ip", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("embed_url", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("device", DEVICE),
    ]
)

VIEW_EVENT_COLUMNS = [f.name for f in VIEW_EVENT.fields]

# Event payload fields carried inside a stored events-API page.
PAGE_EVENT = T.StructType(
    [
        T.StructField("event_key", T.StringType()),
        T.StructField("visitor_key", T.StringType()),
        T.StructField("received_at", T.StringType()),
        T.StructField("percent_viewed", T.DoubleType()),
        T.StructField("ip", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("embed_url", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

# Stored page of the events API, one row per request attempt.
EVENT_PAGE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("media_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SNAPSHOT_FIELDS = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("hashed_id", T.StringType()),
        T.StructField("play_count", T.LongType()),
        T.StructField("play_rate", T.DoubleType()),
        T.StructField("hours_watched", T.DoubleType()),
        T.StructField("engagement", T.DoubleType()),
        T.StructField("visitors", T.LongType()),
    ]
)

# The eleven dim_media columns in order; a snapshot adds snapshot_date.
DIM_MEDIA_COLUMNS = [f.name for f in SNAPSHOT_FIELDS.fields]
SNAPSHOT_VALUE_COLUMNS = DIM_MEDIA_COLUMNS[1:]

MEDIA_SNAPSHOT = T.StructType(
    [SNAPSHOT_FIELDS.fields[0], T.StructField("snapshot_date", T.DateType())]
    + SNAPSHOT_FIELDS.fields[1:]
)

DIM_VISITOR = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("watched_percent", T.DoubleType()),
    ]
)

DAILY_COUNT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("media_id", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)
FACT_KEYS = ["media_id", "visitor_id", "date"]

QUALITY_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("passed", T.BooleanType(), False),
    ]
)

STAR_TABLE_COUNTS = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())]
)

# Working copies of the dimensions keep the winning row's instant or snapshot
# date, so later merges can apply the latest-row rule.
VISITOR_WORKING_COPY = T.StructType([*DIM_VISITOR.fields, T.StructField("received_ts", T.TimestampType())])
MEDIA_WORKING_COPY = T.StructType([*SNAPSHOT_FIELDS.fields, T.StructField("snapshot_date", T.DateType())])
