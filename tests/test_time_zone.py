"""Results do not depend on the session time zone."""

from pyspark.sql import functions as F

from reelstat.operators import model
from reelstat.sources.responses import utc_date
from tests.builders import GOLDEN_EVENTS, events


def snapshot(spark):
    typed = model.typed_events(events(spark, GOLDEN_EVENTS))
    return sorted(
        typed.select("visitor_id", F.unix_micros("received_ts").alias("us"), "event_date").collect(), key=repr
    ), sorted(model.fact_media_engagement(events(spark, GOLDEN_EVENTS)).collect(), key=repr)


def test_instants_and_dates_ignore_the_session_zone(spark):
    utc = snapshot(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = snapshot(spark)
        day = spark.sql("SELECT TIMESTAMP '2024-01-01 23:30:00-05:00' AS t").select(utc_date(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
    assert day.isoformat() == "2024-01-02"
