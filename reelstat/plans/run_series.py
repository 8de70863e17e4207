"""The daily job, run day after day, each run going on from what the last one left.

A run reads the stored API responses and event pages of its day and

1. lands one statistics snapshot per registered video,
2. lands the events of every finished pull not landed before, each with the
   reason for its quarantine, if any,
3. moves each video's cursor to its newest landed event,
4. merges the new snapshots and accepted events into the candidate tables, of
   which only the days and visitor buckets that they touch are rewritten,
5. runs the 24 quality checks on the candidate, from counts kept with its parts,
6. publishes the candidate if all of them pass.

All of it becomes current in one commit at the end: cursors, landings, candidate
and publication. A run that stops before leaves only files that nobody reads,
and is repeated whole. Publishing copies nothing: the published tables are a
list of the candidate's parts, which are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.functions.event_time import parse_instant
from reelstat.operators import merge, model, quality
from reelstat.operators.latest import greatest_per_key
from reelstat.operators.star import StarSchema
from reelstat.schemas import DIM_MEDIA_COLUMNS, FACT, MEDIA_SNAPSHOT, MEDIA_WORKING_COPY, SNAPSHOT_VALUE_COLUMNS, VIEW_EVENT, VISITOR_WORKING_COPY
from reelstat.sources import commits, cursors, pages, part_store, raw_store, responses
from reelstat.sources.tables import Tables
from reelstat.workspace import run_folder

#: A video's newest landed event, and the cursor saved for it before the first run.
CURSORS = T.StructType([T.StructField("media_id", T.StringType()), T.StructField("landed", T.TimestampType()), T.StructField("saved", T.TimestampType())])
LANDED_EVENT = T.StructType([T.StructField("pull_id", T.LongType()), *VIEW_EVENT.fields, T.StructField("reason", T.StringType())])
RUN_REPORT = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("full_loads", T.LongType()),
        T.StructField("snapshots_landed", T.LongType()),
        T.StructField("events_landed", T.LongType()),
        T.StructField("events_quarantined", T.LongType()),
        T.StructField("failed_checks", T.LongType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("fact_rows", T.LongType()),
    ]
)
FIRST_STATE = {"runs": {}, "cursors": None, "events": {}, "snapshots": {}, "fact": {}, "visitors": {}, "media": None, "published": None}


@dataclass(frozen=True)
class DayInput:
    """What the API answered on one run day, with the registry and the cursors saved elsewhere."""

    registry: DataFrame
    responses: DataFrame
    pages: DataFrame
    saved_cursors: DataFrame


def landed_events(spark: SparkSession, state: dict, days: list[str] | None = None) -> DataFrame:
    """All landed events, or those of the given run days, with the reason why a row is in quarantine."""
    paths = [path for day, landings in state["events"].items() if days is None or day in days for path in landings]
    return spark.read.schema(LANDED_EVENT).parquet(*paths) if paths else spark.createDataFrame([], LANDED_EVENT)


def cursors_before_run(spark: SparkSession, state: dict, given: DayInput, first_run: dt.date) -> DataFrame:
    """``media_id, landed, saved`` of each registered video, both null where a full load is due.

    A video registered since the last run gets the cursor saved before the series began, if there is one.
    """
    before = given.saved_cursors.where(responses.utc_date(F.col("saved_at")) < F.lit(first_run))
    saved = cursors.current_cursors(given.registry, before).select("media_id", F.col("since").alias("saved"))
    landed = spark.read.schema(CURSORS).parquet(state["cursors"]) if state["cursors"] else spark.createDataFrame([], CURSORS)
    return saved.join(landed.select("media_id", "landed"), "media_id", "left").select(*CURSORS.fieldNames())


def _land_events(spark: SparkSession, state: dict, given: DayInput, day: dt.date, path: str) -> DataFrame:
    """Write the day's new events, accepted and quarantined; pulls that an earlier run of the day landed are left out."""
    rows = pages.paged_event_source(given.pages).join(given.registry.select("media_id"), "media_id", "left_semi")
    if state["events"].get(str(day)):
        rows = rows.join(landed_events(spark, state, [str(day)]).select("pull_id").distinct(), "pull_id", "left_anti")
    rows = rows.withColumn("ingest_date", F.lit(day)).withColumn("reason", raw_store.quarantine_reason(rows))
    absent = {field.name: F.lit(None).cast(field.dataType) for field in LANDED_EVENT.fields if field.name not in rows.columns}
    rows.withColumns(absent).select(*LANDED_EVENT.fieldNames()).write.parquet(path)
    return spark.read.schema(LANDED_EVENT).parquet(path)


def run_day(spark: SparkSession, root: str, day: dt.date, given: DayInput) -> dict:
    """One daily run; ``root`` holds the series' state. Returns the run's report and commits it with all else.

    Repeated on the same day, it lands only pulls that are new, replaces the
    day's snapshots and counts both landings together.
    """
    number, state = commits.latest(spark, f"{root}/commits")
    state, work = state or FIRST_STATE, f"{root}/runs/{day}-{uuid.uuid4().hex}"
    earlier = state["runs"].get(str(day), {})

    first_run = dt.date.fromisoformat(min([*state["runs"], str(day)]))
    before = cursors_before_run(spark, state, given, first_run)
    before.write.parquet(f"{work}/cursors-before")
    before = spark.read.schema(CURSORS).parquet(f"{work}/cursors-before")

    responses.snapshot_records(given.registry, responses.media_lookup(given.responses)).select(*MEDIA_SNAPSHOT.fieldNames()).write.parquet(f"{work}/snapshots")
    snapshots = spark.read.schema(MEDIA_SNAPSHOT).parquet(f"{work}/snapshots")
    landed = _land_events(spark, state, given, day, f"{work}/events")

    newest = landed.groupBy("media_id").agg(F.max(parse_instant(F.col("received_at"))).alias("newest"))
    moved = before.join(newest, "media_id", "left").select("media_id", F.greatest("landed", "newest").alias("landed"), "saved")
    moved.write.parquet(f"{work}/cursors")

    accepted = landed.where(F.col("reason").isNull())
    typed = model.typed_events(accepted)
    touched = [row["event_date"] for row in typed.select("event_date").distinct().collect()]
    fact, visitors = state["fact"], state["visitors"]
    if touched:
        fact = fact | merge.merged_fact_days(spark, f"{root}/fact", fact, model.fact_from_typed(typed), touched)
        visitors = visitors | merge.merged_visitor_buckets(spark, f"{root}/visitors", visitors, accepted)
    media = model.media_working_copy(snapshots)
    if state["media"]:
        media = spark.read.schema(MEDIA_WORKING_COPY).parquet(state["media"]).unionByName(media)
        media = greatest_per_key(media, ["media_id"], ["snapshot_date", *SNAPSHOT_VALUE_COLUMNS])
    media.select(*MEDIA_WORKING_COPY.fieldNames()).write.parquet(f"{work}/media")
    media = spark.read.schema(MEDIA_WORKING_COPY).parquet(f"{work}/media").select(*DIM_MEDIA_COLUMNS)

    report = quality.stored_quality_report(spark, media, {"fact_media_engagement": fact, "dim_visitor": visitors}, str(day))
    failed = report.where("not passed").count()
    candidate = {"fact": fact, "visitors": visitors, "media": f"{work}/media"}
    published = state["published"] if failed else candidate
    counts = before.agg(F.count_if(F.coalesce("landed", "saved").isNull()).alias("full_loads")).first()
    new = landed.agg(F.count("*").alias("rows"), F.count("reason").alias("quarantined")).first()
    run = {
        "full_loads": earlier.get("full_loads", counts["full_loads"]),
        "snapshots_landed": snapshots.count(),
        "events_landed": earlier.get("events_landed", 0) + new["rows"],
        "events_quarantined": earlier.get("events_quarantined", 0) + new["quarantined"],
        "failed_checks": failed,
        "published": not failed,
        "fact_rows": sum(part["rows"] for part in published["fact"].values()) if published else 0,
    }
    state = state | candidate | {
        "cursors": f"{work}/cursors",
        "events": state["events"] | {str(day): [*state["events"].get(str(day), []), f"{work}/events"]},
        "snapshots": state["snapshots"] | {str(day): f"{work}/snapshots"},
        "published": published,
        "runs": state["runs"] | {str(day): run},
    }
    if not commits.commit(spark, f"{root}/commits", number + 1, state):
        raise RuntimeError(f"another run was committed to {root} while the run of {day} was going on")
    return run


def read_published(spark: SparkSession, root: str) -> StarSchema | None:
    """The published tables, or None before the first publication."""
    published = (commits.latest(spark, f"{root}/commits")[1] or FIRST_STATE)["published"]
    if published is None:
        return None
    visitors = part_store.read_parts(spark, f"{root}/visitors", published["visitors"], VISITOR_WORKING_COPY)
    return StarSchema(
        dim_media=spark.read.schema(MEDIA_WORKING_COPY).parquet(published["media"]).select(*DIM_MEDIA_COLUMNS),
        dim_visitor=visitors.select("visitor_id", "ip_address", "country"),
        fact=part_store.read_parts(spark, f"{root}/fact", published["fact"], FACT).select(*merge.FACT_COLUMNS),
    )


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per run day of the series."""
    runs = (commits.latest(spark, f"{root}/commits")[1] or FIRST_STATE)["runs"]
    return spark.createDataFrame([(dt.date.fromisoformat(day), *(run[name] for name in RUN_REPORT.fieldNames()[1:])) for day, run in sorted(runs.items())], RUN_REPORT)


def replay_runs(spark: SparkSession, registry: DataFrame, stored_responses: DataFrame, stored_pages: DataFrame, saved_cursors: DataFrame, root: str) -> DataFrame:
    """One run for each day of which responses or pages are stored, in order; returns the runs' reports."""
    days = stored_responses.select("run_date").union(stored_pages.select("run_date")).distinct().orderBy("run_date").collect()
    for (day,) in days:
        that_day = F.col("run_date") == F.lit(day)
        run_day(spark, root, day, DayInput(registry, stored_responses.where(that_day), stored_pages.where(that_day), saved_cursors))
    return run_reports(spark, root)


def daily_run_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replay_runs(spark, t.media_registry(), t.media_responses(), t.event_pages(), t.pull_cursors(), run_folder(spark, "run_series"))
