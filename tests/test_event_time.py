"""Event-time text: trusted layouts parse, everything else gives null."""

import datetime as dt

from pyspark.sql import functions as F

from reelstat.functions.event_time import parse_cursor, parse_instant, written_date

CASES = [
    ("2026-01-01T23:30:00-05:00", dt.datetime(2026, 1, 2, 4, 30), dt.date(2026, 1, 1)),
    ("2026-02-06T10:30:19.889674+00:00", dt.datetime(2026, 2, 6, 10, 30, 19, 889674), dt.date(2026, 2, 6)),
    ("2026-02-06T10:30:19.8Z", dt.datetime(2026, 2, 6, 10, 30, 19, 800000), dt.date(2026, 2, 6)),
    ("2026-02-13 19:46:40", dt.datetime(2026, 2, 13, 19, 46, 40), dt.date(2026, 2, 13)),
    ("2026-02-13", dt.datetime(2026, 2, 13), dt.date(2026, 2, 13)),
    ("1970-01-01T00:00:00Z", dt.datetime(1970, 1, 1), dt.date(1970, 1, 1)),
    ("2026-02-30T10:00:00Z", None, None),
    ("2026-01-1T7:00:00Z", None, None),
    ("2026-01-01T24:00:00Z", None, None),
    ("2026-01-01T10:00:00.1234567Z", None, None),
    ("1/14/2026 10:05", None, None),
    ("N/A", None, None),
    ("null", None, None),
    ("", None, None),
    (" 2026-01-01", None, None),
    ("2026-01-01\n", None, None),
    (None, None, None),
]


def test_parse_instant_and_written_date(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    ts = parse_instant(F.col("s"))
    got = df.select("s", ts.alias("ts"), written_date(F.col("s"), ts).alias("d")).collect()
    assert [(r.s, r.ts, r.d) for r in got] == CASES


def test_cursor_accepts_only_the_zoned_form(spark):
    df = spark.createDataFrame([("2026-03-17T00:00:00+00:00",), ("2026-03-17 00:00:00",), ("bad",)], "s string")
    got = [r[0] for r in df.select(parse_cursor(F.col("s"))).collect()]
    assert got == [dt.datetime(2026, 3, 17), None, None]
