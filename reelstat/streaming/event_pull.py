"""Following the paged events API into an append-only store of distinct event records.

Pages arrive as a stream, in any order and sometimes twice. Those of a pull wait
until its empty page and all pages before it are there; then its records that
the store lacks are appended. Waiting pages, finished pulls with each video's
position and the stored events are committed together after every batch, so a
batch that is read again after a stop finds its pulls finished and adds nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstat.functions.event_time import parse_instant
from reelstat.schemas import EVENT_PAGE, PAGE_EVENT
from reelstat.sources import commits, pages

RECORD = T.StructType([T.StructField("media_id", T.StringType()), *PAGE_EVENT.fields])
GROUPED_RECORD = T.StructType([*RECORD.fields, T.StructField("video_group", T.IntegerType())])
FINISHED = T.StructType([T.StructField("pull_id", T.LongType()), T.StructField("media_id", T.StringType()), T.StructField("newest", T.TimestampType())])
#: Groups of videos by which events are stored; a batch is compared with those of its own videos only.
VIDEO_GROUPS = 64


def _stored(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stored_events(spark: SparkSession, store: str, groups: list[int] | None = None) -> DataFrame:
    """Every distinct event record of the pulls finished so far, or those of some groups of videos."""
    paths = commits.latest(spark, f"{store}/commits")[1].get("events", [])
    if not paths:
        return spark.createDataFrame([], RECORD)
    events = spark.read.schema(GROUPED_RECORD).option("basePath", f"{store}/events").parquet(*paths)
    return (events if groups is None else events.where(F.col("video_group").isin(groups))).select(*RECORD.fieldNames())


def pull_positions(spark: SparkSession, store: str) -> DataFrame:
    """``media_id, since``: each video's newest event of the finished pulls, from which its next pull starts."""
    state = commits.latest(spark, f"{store}/commits")[1]
    return _stored(spark, state.get("pulls", []), FINISHED).groupBy("media_id").agg(F.max("newest").alias("since"))


def add_pages(spark: SparkSession, store: str, arrived: DataFrame) -> None:
    """Take in pages of the API and append the new records of the pulls that they finish."""
    number, state = commits.latest(spark, f"{store}/commits")
    batch = uuid.uuid4().hex
    work, events = f"{store}/batches/{batch}", f"{store}/events/batch={batch}"
    finished = _stored(spark, state.get("pulls", []), FINISHED).select("pull_id")
    here = _stored(spark, state.get("waiting", []), EVENT_PAGE).unionByName(arrived.select(*EVENT_PAGE.fieldNames()).where("status = 200"))
    here.join(finished, "pull_id", "left_anti").dropDuplicates(["pull_id", "page", "attempt"]).write.parquet(f"{work}/pages")
    here = _stored(spark, [f"{work}/pages"], EVENT_PAGE)

    rows = pages.paged_event_source(here)
    newest = rows.groupBy("pull_id").agg(F.max(parse_instant(F.col("received_at"))).alias("newest"))
    done = pages.pull_outcomes(here).where("succeeded").select("pull_id", "media_id").join(newest, "pull_id", "left")
    done.select(*FINISHED.fieldNames()).write.parquet(f"{work}/pulls")
    done = _stored(spark, [f"{work}/pulls"], FINISHED)
    here.join(done.select("pull_id"), "pull_id", "left_anti").write.parquet(f"{work}/waiting")

    group = F.pmod(F.xxhash64("media_id"), F.lit(VIDEO_GROUPS)).cast("int")
    groups = [row[0] for row in done.select(group).distinct().collect()]
    known = stored_events(spark, store, groups)
    new = rows.select(*RECORD.fieldNames()).distinct().alias("new")
    same = reduce(lambda one, other: one & other, [F.col(f"new.{name}").eqNullSafe(F.col(f"known.{name}")) for name in RECORD.fieldNames()])
    new = new.join(known.alias("known"), same, "left_anti").withColumn("video_group", group)
    new.hint("rebalance", "video_group").write.partitionBy("video_group").parquet(events)

    after = {"waiting": [f"{work}/waiting"], "pulls": [*state.get("pulls", []), f"{work}/pulls"], "events": [*state.get("events", []), events]}
    if not commits.commit(spark, f"{store}/commits", number + 1, after):
        raise RuntimeError(f"two streams write to {store}")


def follow_event_pages(stream: DataFrame, registry: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the events of registered videos as their pages arrive."""

    def take_in(batch: DataFrame, batch_id: int) -> None:
        add_pages(batch.sparkSession, store, batch.join(registry.select("media_id"), "media_id", "left_semi"))

    writer = stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


STREAM_EVENT_PULL_SQL = f"""
SELECT DISTINCT {", ".join(RECORD.fieldNames())} FROM ({pages.PAGED_EVENT_SOURCE_SQL}) p
WHERE media_id IN (SELECT media_id FROM media_registry)
"""
