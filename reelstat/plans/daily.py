"""The whole daily run, in order.

1. Snapshot landing: registry + stored statistics and details responses ->
   one snapshot per registered video and run day in the snapshot store.
2. Event landing: every stored pull of a registered video not landed before
   is appended to the raw store; per-video cursors are saved afterwards.
3. Validation: rows without a visitor or a readable event time would break
   the fact's keys, so they go to a quarantine store with their reason.
4. Star-schema build from the whole validated history (earlier landings plus
   this run's), so replays and late rows resolve by the model's rules.
5. The 24 quality checks on the staged tables, and publication to the target
   only when every check passes.

Returns one row per step with the number of rows it produced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.operators.star import build_star_schema
from reelstat.plans import ingest
from reelstat.plans.refresh import DEFAULT_AS_OF, validated_refresh
from reelstat.schemas import MEDIA_SNAPSHOT, VIEW_EVENT
from reelstat.sources import raw_store, snapshot_store
from reelstat.sources.tables import Tables
from reelstat.workspace import run_folder

RUN_SUMMARY = T.StructType([T.StructField("step", T.StringType()), T.StructField("rows", T.LongType())])


def landed_pulls_as_events(landed: DataFrame) -> DataFrame:
    """Landed pull rows in the raw event shape (no parsed device details)."""
    return landed.select(
        *[
            F.col(f.name).cast(f.dataType) if f.name in landed.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in VIEW_EVENT.fields
        ]
    )


def daily_run(
    spark: SparkSession,
    tables_dir: str,
    target: str,
    work: str,
    as_of: str = DEFAULT_AS_OF,
    saved_at: dt.datetime | None = None,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    registry = t.media_registry()
    saved_at = saved_at or dt.datetime.now(dt.timezone.utc)

    snapshots_store = f"{work}/snapshots"
    ingest.land_snapshots(registry, t.media_responses(), snapshots_store)
    new_snapshots = snapshot_store.read_snapshots(spark, snapshots_store)

    # What a run derives goes to folders of its own, so a rerun adds nothing twice
    # and a blocked run leaves nothing in the way.
    derived = f"{work}/runs/{uuid.uuid4().hex}"
    raw = f"{work}/raw"
    ingest.land_pulls(spark, t.event_pages(), registry, raw, f"{work}/cursors", saved_at)
    new_events = landed_pulls_as_events(ingest.read_landed_pulls(spark, raw))

    history = t.view_events().select(*[f.name for f in VIEW_EVENT.fields]).unionByName(new_events)
    raw_store.validate_and_route(history, f"{derived}/clean", f"{derived}/quarantine", parts=["ingest_date"])
    events = raw_store.read_events(spark, f"{derived}/clean")
    quarantined = raw_store.read_quarantine(spark, f"{derived}/quarantine").count()
    snapshots = t.media_snapshots().select(*[f.name for f in MEDIA_SNAPSHOT.fields]).unionByName(new_snapshots)
    result = validated_refresh(spark, build_star_schema(events, snapshots), target, as_of, staging=f"{derived}/staging")

    report = result.report.agg(
        F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("failed")
    ).first()
    summary = [
        ("snapshots_landed", new_snapshots.count()),
        ("events_landed", new_events.count()),
        ("events_quarantined", quarantined),
        ("checks_passed", report["passed"]),
        ("checks_failed", report["failed"]),
        ("published", 1 if result.published else 0),
    ]
    return spark.createDataFrame(summary, RUN_SUMMARY)


def daily_refresh(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    folder = run_folder(spark, "daily_refresh")
    return daily_run(spark, tables_dir, f"{folder}/published", f"{folder}/work", as_of)
