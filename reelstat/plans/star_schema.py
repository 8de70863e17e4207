"""Writing and reading the three star-schema tables.

A star-schema folder holds ``dim_media``, ``dim_visitor`` and
``fact_media_engagement`` as Parquet; the fact is partitioned by ``date`` so
daily jobs and merges touch only the days they need. Rows are counted from the
footers of the written files, so a stage that ran twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators.star import StarSchema, build_star_schema
from reelstat.schemas import DIM_MEDIA_COLUMNS, DIM_VISITOR, FACT, FACT_KEYS, SNAPSHOT_FIELDS, STAR_TABLE_COUNTS
from reelstat.sources import cursors, versioned
from reelstat.sources.tables import Tables
from reelstat.operators import model
from reelstat.workspace import run_folder

TABLE_NAMES = ("dim_media", "dim_visitor", "fact_media_engagement")
FACT_COLUMNS = [*FACT_KEYS, "watched_percent"]


def _write(df: DataFrame, path: str, mode: str, partition_by: list[str] | None = None) -> int:
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def write_star_schema(star: StarSchema, folder: str, mode: str = "overwrite") -> dict[str, int]:
    """Write the three tables below ``folder``; returns their row counts.

    With ``mode="overwrite"`` each previous table is replaced whole.
    """
    return {
        "dim_media": _write(star.dim_media, f"{folder}/dim_media", mode),
        "dim_visitor": _write(star.dim_visitor, f"{folder}/dim_visitor", mode),
        "fact_media_engagement": _write(star.fact, f"{folder}/fact_media_engagement", mode, ["date"]),
    }


def read_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    """The three tables of a star-schema folder, columns in their defined order."""
    return StarSchema(
        dim_media=spark.read.schema(SNAPSHOT_FIELDS).parquet(f"{folder}/dim_media").select(*DIM_MEDIA_COLUMNS),
        dim_visitor=spark.read.schema(DIM_VISITOR).parquet(f"{folder}/dim_visitor").select("visitor_id", "ip_address", "country"),
        fact=spark.read.schema(FACT).parquet(f"{folder}/fact_media_engagement").select(*FACT_COLUMNS),
    )


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(n, counts[n]) for n in TABLE_NAMES], STAR_TABLE_COUNTS)


def star_schema_build(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the star schema from all landed events and snapshots and write it.

    Returns one row per table with its row count. ``target`` defaults to a new
    folder below the cluster's shared checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    folder = target or run_folder(spark, "star_schema")
    counts = write_star_schema(build_star_schema(t.view_events(), t.media_snapshots()), folder)
    return counts_frame(spark, counts)


def full_reload(
    spark: SparkSession, events: DataFrame, snapshots: DataFrame, state_root: str
) -> tuple[StarSchema, str]:
    """Backfill: ignore earlier derived state and cursors and rebuild from all history.

    The rebuilt tables and the per-video cursors are written as a new committed
    version below ``state_root``; earlier versions are left as they were but
    are no longer current. Returns the rebuilt tables read back and the version
    path.
    """
    version = f"{state_root}/{versioned.new_version_name(spark, state_root)}"
    typed = model.typed_events(events)
    star = StarSchema(
        dim_media=model.dim_media(snapshots),
        dim_visitor=model.dim_visitor_from_typed(typed),
        fact=model.fact_from_typed(typed),
    )
    write_star_schema(star, f"{version}/tables", mode="errorifexists")
    cursors.ingest_cursors(typed).write.mode("errorifexists").parquet(f"{version}/cursors")
    versioned.commit(spark, version)
    return read_star_schema(spark, f"{version}/tables"), version


def current_state(spark: SparkSession, state_root: str) -> str | None:
    """The newest committed state version below ``state_root``."""
    return versioned.current_version(spark, state_root)


def full_reload_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild everything from the whole landed history; returns the rebuilt fact."""
    t = Tables(spark, tables_dir)
    state_root = run_folder(spark, "full_reload")
    star, _ = full_reload(spark, t.view_events(), t.media_snapshots(), state_root)
    return star.fact
