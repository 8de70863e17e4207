"""Data-quality checks on the star schema.

The default suite has 24 checks: 5 not-null, 3 uniqueness, 12 required-column,
3 minimum-row-count and 1 freshness. Each yields one report row
``(table_name, check_name, target, observed, threshold, passed)``; ``passed``
is never null, and a missing column or empty table gives a failed row instead
of an error, so every check always runs.

Each table is scanned once: its null counts, row count, distinct-key count and
newest date are computed in a single aggregation, then unpivoted into report
rows. Column checks read only the schema. Of tables that are stored in parts,
each part's counts can be kept with it and summed (``part_measures``,
``stored_table_checks``), so that a daily run reads only the parts it changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.schemas import QUALITY_REPORT

NOT_NULL = {
    "dim_media": ["media_id"],
    "dim_visitor": ["visitor_id"],
    "fact_media_engagement": ["media_id", "visitor_id", "date"],
}
UNIQUE = {
    "dim_media": ["media_id"],
    "dim_visitor": ["visitor_id"],
    "fact_media_engagement": ["media_id", "visitor_id", "date"],
}
REQUIRED_COLUMNS = {
    "dim_media": ["media_id", "channel", "title", "play_count", "play_rate"],
    "dim_visitor": ["visitor_id", "ip_address", "country"],
    "fact_media_engagement": ["media_id", "visitor_id", "date", "watched_percent"],
}
MIN_ROWS = {"dim_media": 2, "dim_visitor": 1, "fact_media_engagement": 1}
FRESHNESS_TABLE = "fact_media_engagement"
FRESHNESS_COLUMN = "date"
FRESHNESS_MAX_DAYS = 30

TABLE_ORDER = ("dim_media", "dim_visitor", "fact_media_engagement")


def _row(table: str, check: str, target: str, observed: Column, threshold: int, op: str) -> Column:
    observed = observed.cast("bigint")
    limit = F.lit(threshold).cast("bigint")
    test = observed <= limit if op == "le" else observed >= limit
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(target).alias("target"),
        observed.alias("observed"),
        limit.alias("threshold"),
        F.coalesce(test, F.lit(False)).alias("passed"),
    )


def _missing() -> Column:
    return F.lit(None).cast("bigint")


def _table_aggregates(name: str, columns: Iterable[str]) -> dict[str, Column]:
    """What the data checks of a table need to know, each as an aggregate."""
    cols, keys = set(columns), UNIQUE[name]
    aggs = {"_rows": F.count(F.lit(1))} | {f"_null_{c}": F.count_if(F.col(c).isNull()) for c in NOT_NULL[name] if c in cols}
    if all(k in cols for k in keys):
        # A struct key counts null parts as equal values; a plain
        # multi-column distinct count would skip rows holding a null.
        aggs["_distinct"] = F.count_distinct(F.struct(*keys))
    if name == FRESHNESS_TABLE and FRESHNESS_COLUMN in cols:
        aggs["_newest"] = F.max(FRESHNESS_COLUMN)
    return aggs


def _table_checks(name: str, df: DataFrame, *, nulls: bool, unique: bool, rows: bool, as_of: str | None = None) -> DataFrame:
    """Not-null, uniqueness, row-count and, with ``as_of``, freshness rows of one table from one aggregation."""
    aggs = _table_aggregates(name, df.columns)
    wanted = {metric: agg for metric, agg in aggs.items() if unique or metric != "_distinct"}
    return _checks_of(name, df.agg(*[v.alias(k) for k, v in wanted.items()]), nulls=nulls, unique=unique, rows=rows, as_of=as_of)


def _checks_of(name: str, stats: DataFrame, *, nulls: bool, unique: bool, rows: bool, as_of: str | None) -> DataFrame:
    """Check rows from a table's aggregates; those of missing columns fail."""
    known = lambda metric: F.col(metric) if metric in stats.columns else _missing()
    out = []
    if nulls:
        out += [_row(name, "not_null", c, known(f"_null_{c}"), 0, "le") for c in NOT_NULL[name]]
    if unique:
        out.append(_row(name, "unique", ",".join(UNIQUE[name]), F.col("_rows") - known("_distinct"), 0, "le"))
    if rows:
        out.append(_row(name, "min_rows", "*", F.col("_rows"), MIN_ROWS[name], "ge"))
    if as_of and name == FRESHNESS_TABLE:
        age = F.datediff(F.lit(as_of).cast("date"), F.col("_newest")) if "_newest" in stats.columns else _missing()
        out.append(_row(name, "freshness", FRESHNESS_COLUMN, age, FRESHNESS_MAX_DAYS, "le"))
    return stats.select(F.explode(F.array(*out)).alias("r")).select("r.*")


def part_measures(name: str) -> dict[str, Column]:
    """Aggregates to keep with each part of a stored table. No key is in two parts, so they add up to those of the table."""
    aggs = _table_aggregates(name, REQUIRED_COLUMNS[name])
    return {metric: agg for metric, agg in aggs.items() if metric not in ("_rows", "_newest")}


def stored_table_checks(spark: SparkSession, name: str, parts: Mapping[str, Mapping], as_of: str) -> DataFrame:
    """A table's data checks from what is kept with its parts, without reading it."""
    measures = part_measures(name)
    totals = {"_rows": sum(part["rows"] for part in parts.values())} | {metric: sum(part[metric] for part in parts.values()) for metric in measures}
    days = [part.partition("=")[2] for part in parts if part.startswith(f"{FRESHNESS_COLUMN}=") and "__HIVE" not in part]
    schema = ", ".join([*(f"{metric} long" for metric in totals), "_newest string"])
    stats = spark.createDataFrame([(*totals.values(), max(days, default=None))], schema)
    return _checks_of(name, stats.withColumn("_newest", F.col("_newest").cast("date")), nulls=True, unique=True, rows=True, as_of=as_of)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def not_null_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([_table_checks(n, tables[n], nulls=True, unique=False, rows=False) for n in TABLE_ORDER])


def uniqueness_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([_table_checks(n, tables[n], nulls=False, unique=True, rows=False) for n in TABLE_ORDER])


def row_count_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([_table_checks(n, tables[n], nulls=False, unique=False, rows=True) for n in TABLE_ORDER])


def column_checks(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Required-column rows from the schemas alone; no data is read."""
    rows = []
    for name in TABLE_ORDER:
        present = set(tables[name].columns)
        for c in REQUIRED_COLUMNS[name]:
            observed = 1 if c in present else 0
            rows.append((name, "column_present", c, observed, 1, observed >= 1))
    return spark.createDataFrame(rows, QUALITY_REPORT)


def freshness_check(fact: DataFrame, as_of: str, max_days: int = FRESHNESS_MAX_DAYS) -> DataFrame:
    """Days from the newest fact date to ``as_of``; null and failed when there is none."""
    if FRESHNESS_COLUMN in fact.columns:
        age = F.datediff(F.lit(as_of).cast("date"), F.max(FRESHNESS_COLUMN))
    else:
        age = _missing()
    stats = fact.agg(age.cast("bigint").alias("_age"))
    row = _row(FRESHNESS_TABLE, "freshness", FRESHNESS_COLUMN, F.col("_age"), max_days, "le")
    return stats.select(row.alias("r")).select("r.*")


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """All 24 checks; each table is aggregated once."""
    data_checks = [_table_checks(n, tables[n], nulls=True, unique=True, rows=True, as_of=as_of) for n in TABLE_ORDER]
    return _union([*data_checks, column_checks(spark, tables)])


def stored_quality_report(spark: SparkSession, dim_media: DataFrame, parts: Mapping[str, Mapping[str, Mapping]], as_of: str) -> DataFrame:
    """All 24 checks of tables stored in parts; only ``dim_media``, one row per video, is read.

    ``parts`` has the parts of each other table with what ``part_measures`` keeps.
    """
    tables = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in REQUIRED_COLUMNS[name])) for name in parts}
    stored = [stored_table_checks(spark, name, parts[name], as_of) for name in parts]
    media = _table_checks("dim_media", dim_media, nulls=True, unique=True, rows=True)
    return _union([media, *stored, column_checks(spark, tables | {"dim_media": dim_media})])


def quality_verdict(report: DataFrame) -> DataFrame:
    return report.agg(
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
    ).withColumn("ok", F.col("failed_checks") == 0)


# DuckDB statements of the checks over the model's own statements.

def _table_sql() -> dict[str, str]:
    from reelstat.operators.model import DIM_MEDIA_SQL, DIM_VISITOR_SQL, FACT_MEDIA_ENGAGEMENT_SQL

    return {
        "dim_media": DIM_MEDIA_SQL,
        "dim_visitor": DIM_VISITOR_SQL,
        "fact_media_engagement": FACT_MEDIA_ENGAGEMENT_SQL,
    }


def _check_sql(table: str, check: str, target: str, observed: str, threshold: int, op: str) -> str:
    src = _table_sql()[table]
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{target}' AS target, "
        f"CAST(o AS BIGINT) AS observed, CAST({threshold} AS BIGINT) AS threshold, "
        f"coalesce(o {op} {threshold}, false) AS passed FROM (SELECT {observed} AS o FROM ({src}) t)"
    )


QUALITY_NULLS_SQL = "\nUNION ALL\n".join(
    _check_sql(t, "not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)", 0, "<=")
    for t in TABLE_ORDER
    for c in NOT_NULL[t]
)

QUALITY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    _check_sql(t, "unique", ",".join(UNIQUE[t]), f"count(*) - count(DISTINCT ({', '.join(UNIQUE[t])}, 0))", 0, "<=")
    for t in TABLE_ORDER
)

QUALITY_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    _check_sql(t, "min_rows", "*", "count(*)", MIN_ROWS[t], ">=") for t in TABLE_ORDER
)

QUALITY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'column_present' AS check_name, '{c}' AS target, "
    f"CAST(1 AS BIGINT) AS observed, CAST(1 AS BIGINT) AS threshold, true AS passed"
    for t in TABLE_ORDER
    for c in REQUIRED_COLUMNS[t]
)

QUALITY_FRESHNESS_SQL = _check_sql(
    "fact_media_engagement", "freshness", "date", "DATE '2026-04-15' - max(date)", FRESHNESS_MAX_DAYS, "<="
)

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"({q})"
    for q in (QUALITY_NULLS_SQL, QUALITY_UNIQUENESS_SQL, QUALITY_COLUMNS_SQL, QUALITY_ROW_COUNTS_SQL, QUALITY_FRESHNESS_SQL)
)

QUALITY_VERDICT_SQL = f"""
SELECT count(*) FILTER (WHERE passed) AS passed_checks, count(*) FILTER (WHERE NOT passed) AS failed_checks,
       count(*) FILTER (WHERE NOT passed) = 0 AS ok
FROM ({QUALITY_REPORT_SQL}) r
"""
