"""Campaign parameters and the media history on small made-up rows."""

from pyspark.sql import functions as F

from reelstat.operators.campaigns import campaign_engagement, url_parameter
from reelstat.operators.media_history import dim_media_history
from reelstat.schemas import MEDIA_SNAPSHOT
from tests.builders import day, events


def test_url_parameter_takes_the_first_exact_name_and_keeps_what_it_cannot_decode(spark):
    values = {
        "https://a.test/?utm_source=x&utm_source=y": "x",
        "https://a.test/#top?utm_source=a+b%20c#utm_source=z": "a b c",
        "https://a.test/?q=1?&utm_source=caf%C3%A9": "café",
        "https://a.test/?utm_source=%EF%BF%BD": "�",
        "https://a.test/?utm_source=50%+off": "50%+off",
        "https://a.test/?utm_source=%+1": "%+1",
        "https://a.test/?utm_source=caf%E9+x": "caf%E9+x",
        "https://a.test/?utm_source=": "",
        "https://a.test/?UTM_SOURCE=x&my_utm_source=y": None,
        "https://a.test/?a=1#utm_source=x": None,
        "https://a.test/utm_source=x": None,
        None: None,
    }
    rows = spark.createDataFrame([(url,) for url in values], "url string")
    assert dict(rows.select("url", url_parameter(F.col("url"), "utm_source")).collect()) == values


def test_campaigns_count_sessions_once(spark):
    viewed = events(spark, [("a", visitor, None, None, None, percent, None, key) for visitor, percent, key in [
        ("v1", 0.2, "e1"), ("v1", 1.0, "e1"), ("v1", 1.0, "e1"), ("v2", float("nan"), "e2"), (None, None, "e3"),
    ]])
    tagged = viewed.withColumn("embed_url", F.when(F.col("event_key") != "e3", F.lit("https://a.test/?utm_campaign=c&utm_source=s")))
    assert sorted(map(tuple, campaign_engagement(tagged).collect()), key=str) == [("s", "c", 2, 2, 1), (None, None, 1, 0, 0)]
    assert campaign_engagement(tagged.limit(0)).count() == 0


def test_history_bridges_missing_details_and_splits_at_changes(spark):
    days = [("2024-01-01", "web", ""), ("2024-01-02", "web", "Intro"), ("2024-01-04", "web", None), ("2024-01-05", None, "Intro"), ("2024-01-06", "web", "Intro")]
    snapshots = spark.createDataFrame([("m", day(at), channel, title, *[None] * 8) for at, channel, title in days], MEDIA_SNAPSHOT)
    found = dim_media_history(snapshots).orderBy("valid_from").select("valid_from", "valid_to", "channel", "title").collect()
    assert [tuple(row) for row in found] == [
        (day("2024-01-01"), day("2024-01-02"), "web", None),
        (day("2024-01-02"), day("2024-01-05"), "web", "Intro"),
        (day("2024-01-05"), day("2024-01-06"), None, "Intro"),
        (day("2024-01-06"), None, "web", "Intro"),
    ]
