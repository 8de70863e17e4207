"""The API as Spark tables: events as a data source, statistics and details as lookups.

    spark.dataSource.register(VideoEvents)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    events = spark.read.format("video_events").option("url", url).option("videos", "a,b").load()
    events.where("media_id = 'a' AND received_ts >= '2026-03-01'")

Requests are made in the tasks, one video in each. Filters on the video and on
the event's time reach the API: other videos aren't asked for, and the earliest
wanted time becomes the pull's cursor.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition

from reelstat.functions.arrow_rows import map_partitions
from reelstat.schemas import PAGE_EVENT
from reelstat.sources import api

VIDEO_EVENT = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        *PAGE_EVENT.fields,
        T.StructField("received_ts", T.TimestampType()),
    ]
)
LOOKUP = "media_id string, endpoint string, status int, body string, succeeded boolean, attempts int, wait_seconds int"
#: Bytes of a pull's pages that a task keeps in memory before it puts them on its disk.
PULL_MEMORY = 64 << 20


class PullFailed(Exception):
    """A pull ended with a page that had no successful attempt."""


def _instant(text: object) -> dt.datetime | None:
    """The instant of an event time that has a zone."""
    try:
        found = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return found if found.tzinfo else None


def _value(field: T.StructField, value: object) -> object:
    if value is None:
        return None
    if isinstance(field.dataType, T.DoubleType):
        return float(value) if isinstance(value, (int, float)) else None
    return value if isinstance(value, str) else json.dumps(value)


class VideoPull(InputPartition):
    def __init__(self, media_id: str):
        super().__init__(media_id)


class VideoEventsReader(DataSourceReader):
    """Pulls each video in a task of its own.

    A pull's events are passed on when its empty page has arrived. A failed pull
    fails the read, or, with the option ``failed`` set to ``skip``, gives no rows.
    """

    def __init__(self, options: dict[str, str]):
        self.transport = api.transport_for(options["url"], options.get("token", ""))
        self.videos = [video.strip() for video in options["videos"].split(",") if video.strip()]
        self.since: dt.datetime | None = None
        self.skip = options.get("failed", "stop") == "skip"

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            match condition:
                case EqualTo(("media_id",), value):
                    self.videos = [video for video in self.videos if video == value]
                case In(("media_id",), values):
                    self.videos = [video for video in self.videos if video in values]
                case GreaterThanOrEqual(("received_ts",), value) | GreaterThan(("received_ts",), value):
                    self.since = max(filter(None, [self.since, value]))
                    # The API may return earlier events of the same day, so Spark filters again.
                    yield condition
                case _:
                    yield condition

    def partitions(self) -> list[InputPartition]:
        return [VideoPull(video) for video in self.videos]

    def read(self, partition: VideoPull) -> Iterator[tuple]:
        since = self.since and self.since.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with tempfile.SpooledTemporaryFile(PULL_MEMORY, "w+") as kept:
            for page, answer in api.pull_pages(self.transport, partition.value, since):
                if answer.content is None:
                    if self.skip:
                        return
                    raise PullFailed(f"page {page} of {partition.value} failed with status {answer.status}")
                kept.write(json.dumps(answer.content) + "\n")
            kept.seek(0)
            for page, line in enumerate(kept, 1):
                for position, event in enumerate(json.loads(line), 1):
                    event = event if isinstance(event, dict) else {}
                    yield (partition.value, page, position, *(_value(field, event.get(field.name)) for field in PAGE_EVENT.fields), _instant(event.get("received_at")))


class VideoEvents(DataSource):
    """Viewing events of the paged events API; options ``url``, ``videos``, ``token`` and ``failed``."""

    @classmethod
    def name(cls) -> str:
        return "video_events"

    def schema(self) -> T.StructType:
        return VIDEO_EVENT

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return VideoEventsReader(dict(self.options))


def look_up(videos: DataFrame, endpoint: str, transport: api.Transport) -> DataFrame:
    """``stats`` or ``details`` of every video of a table: one row each with its last answer.

    Requests are made in the tasks, one after the other, so the number of
    partitions of ``videos`` bounds how many are under way at once. A video whose
    attempts all failed has its last status and ``succeeded`` false; the others
    go on.
    """

    def fetch(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (media_id,) in rows:
            answer = api.ask(transport, api.Request(endpoint, media_id))
            yield media_id, endpoint, answer.status, answer.body, answer.content is not None, answer.attempts, answer.wait_seconds

    return map_partitions(videos.select("media_id").where("media_id is not null"), fetch, LOOKUP)
