"""Readers for raw data kept in per-video folders, and for drifting batches.

Older raw data is stored one file per video and day under
``<root>/<media_id>/date=<day>/``: event files hold one indented JSON array
each, snapshot files one indented JSON object each. That layout does not fit
Spark's ``key=value`` partition discovery, so the readers scan every file
with a declared schema and take the video and day from each row's file path. A
video with no files simply contributes no rows. Such files cannot be split, so
new data is landed as JSON Lines instead (see ``raw_store``).

Such a store has very many small files. On local and mounted disks tasks list
and read them, so that the Spark driver holds none of their names and a task
reads thousands. On other file systems Spark's own JSON reader does
(``recursiveFileLookup`` turns discovery off).
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.schemas import MEDIA_SNAPSHOT, VIEW_EVENT
from reelstat.sources import fs

#: Bytes of text that a task passes on at a time, and files with their names.
_BATCH_BYTES, _BATCH_NAMES = 8 << 20, 10_000
_FOLDER_PATTERN = r"/([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"


def _folder_name(encoded: Column) -> Column:
    """A folder's name as written: file paths are URI-encoded, over Spark's own escapes of special characters."""
    decoded = lambda text: F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
    return decoded(decoded(encoded))


def _payload(schema: T.StructType, drop: Sequence[str]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in drop])


def _visible(name: str) -> bool:
    """Whether Spark's readers see a file or folder of this name."""
    return not (name.startswith(".") or name.endswith("._COPYING_") or name.startswith("_") and "=" not in name)


def _files_below(path: str) -> Iterator[str]:
    if not os.path.isdir(path):
        yield path
        return
    with os.scandir(path) as entries:
        for entry in entries:
            if _visible(entry.name):
                yield from _files_below(entry.path) if entry.is_dir() else [entry.path]


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of all files in the given folders."""
    found = []
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            for path in _files_below(folder):
                found.append(path)
                if len(found) == _BATCH_NAMES:
                    yield pa.record_batch([found], ["path"])
                    found = []
    if found:
        yield pa.record_batch([found], ["path"])


def _decoded(raw: bytes) -> str | None:
    """JSON text in any Unicode encoding, None if it is broken."""
    try:
        return raw.decode(json.detect_encoding(raw))
    except UnicodeDecodeError:
        return None


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The URI-encoded path and whole text of each file that isn't blank; compressed files are known by their names."""
    paths, texts, size = [], [], 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with pa.input_stream(path, compression="detect") as file:
                raw = file.read()
            if not raw.strip():
                continue
            paths.append(quote(path, safe="/="))
            texts.append(_decoded(raw))
            size += len(raw)
            if size >= _BATCH_BYTES:
                yield pa.record_batch([paths, texts], ["path", "text"])
                paths, texts, size = [], [], 0
    if paths:
        yield pa.record_batch([paths, texts], ["path", "text"])


def _read_by_tasks(spark: SparkSession, root: str, payload: T.StructType) -> DataFrame:
    """Records of all JSON files below a folder on a local or mounted disk, with their ``_path``; an unreadable file gives a row of nulls."""
    tasks = 16 * spark.sparkContext.defaultParallelism
    folders = spark.createDataFrame([(f"{root}/{name}",) for name in os.listdir(root) if _visible(name)], "path string")
    # Dealt out twice, as one folder can have most of the files.
    files = folders.repartition(tasks).mapInArrow(_list_files, "path string").repartition(tasks)
    records = F.from_json("text", T.ArrayType(payload))
    unreadable = F.array(F.lit(None).cast(payload))
    return files.mapInArrow(_read_files, "path string, text string").select(F.col("path").alias("_path"), F.inline(F.coalesce(records, unreadable)))


def _scan(spark: SparkSession, root: str, payload: T.StructType) -> DataFrame | None:
    # One video with files is enough to know; listing those of all videos here would take the Spark driver long.
    videos = (re.sub(r"([\\*?\[\]{}])", r"\\\1", name) for name in fs.list_dirs(spark, root))
    if not any(fs.has_files(spark, f"{root}/{video}/date=*/*") for video in videos):
        return None
    local = fs.local_path(spark, root)
    if local is not None:
        df = _read_by_tasks(spark, local, payload)
    else:
        with fs.listed_by_cores(spark):
            df = spark.read.schema(payload).option("multiLine", True).option("recursiveFileLookup", True).json(root)
        df = df.select("*", F.col("_metadata.file_path").alias("_path"))
    path = F.col("_path")
    return df.select(
        *payload.names,
        _folder_name(F.regexp_extract(path, _FOLDER_PATTERN, 1)).alias("_folder_id"),
        F.to_date(F.regexp_extract(path, _FOLDER_PATTERN, 2)).alias("_folder_day"),
    )


def scan_event_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Events from per-video, per-landing-day JSON array files, one row per element."""
    payload = _payload(VIEW_EVENT, ["media_id", "ingest_date"])
    df = _scan(spark, root, payload)
    if df is None:
        return spark.createDataFrame([], VIEW_EVENT)
    return df.select(
        *[
            F.col("_folder_id").alias("media_id")
            if f.name == "media_id"
            else F.col("_folder_day").alias("ingest_date")
            if f.name == "ingest_date"
            else F.col(f.name)
            for f in VIEW_EVENT.fields
        ]
    )


def scan_snapshot_objects(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots from per-video, per-day JSON object files; the day comes from the folder."""
    payload = _payload(MEDIA_SNAPSHOT, ["snapshot_date"])
    df = _scan(spark, root, payload)
    if df is None:
        return spark.createDataFrame([], MEDIA_SNAPSHOT)
    return df.select(
        *[F.col("_folder_day").alias(f.name) if f.name == "snapshot_date" else F.col(f.name) for f in MEDIA_SNAPSHOT.fields]
    )


def combine_batches(batches: Sequence[DataFrame], schema: T.StructType = VIEW_EVENT) -> DataFrame:
    """Union raw batches whose schemas differ, matching columns by name.

    Columns missing from a batch are null; whole-number and decimal columns
    widen to the declared type; columns outside ``schema`` are kept after the
    declared ones.
    """
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    declared = {f.name for f in schema.fields}
    cols = [
        (F.col(f.name) if f.name in combined.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    extras = [c for c in combined.columns if c not in declared]
    return combined.select(*cols, *extras)
