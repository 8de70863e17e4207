"""Physical plans stay on the JVM, prune columns and shuffle once for the fact."""

from pyspark.sql import functions as F

from reelstat.llm.groups import in_block_pairs
from reelstat.llm.simhash import near_links, ring_for
from reelstat.operators import metrics, model, monitoring
from reelstat.sources import pages
from reelstat.sources.tables import Tables
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_is_one_partial_and_final_hash_aggregate(spark):
    events = Tables(spark, data_dir("sf0.001")).view_events()
    text = plan(model.fact_media_engagement(events))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_max(watched_percent" in text and "HashAggregate" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<media_id:string,visitor_key:string,received_at:string,percent_viewed:double>" in text


def test_daily_engagement_joins_a_small_media_dimension_by_broadcast(spark):
    t = Tables(spark, data_dir("sf0.001"))
    events, snapshots = t.view_events(), t.media_snapshots()
    df = metrics.daily_engagement(model.fact_media_engagement(events), model.dim_media(snapshots))
    df.collect()
    text = plan(df)
    assert "BroadcastHashJoin" in text
    assert "Python" not in text


def test_replay_duplicates_shuffle_digests_instead_of_rows(spark):
    events = Tables(spark, data_dir("sf0.001")).view_events()
    text = plan(monitoring.replay_duplicates(events))
    assert "partial_count(1)" in text[text.rindex("Exchange hashpartitioning") :]
    assert "user_agent" not in text[: text.rindex("Exchange hashpartitioning")]


def test_paged_events_read_bodies_for_one_shuffle(spark):
    df = pages.paged_event_source(Tables(spark, data_dir("sf0.001")).event_pages())
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_exploded_rows_are_never_collected_to_find_their_company(spark):
    keys = F.explode(F.sequence(F.col("id"), F.col("id") + 30)).alias("key")
    df = in_block_pairs(spark.range(1000).select("id", keys), "key", F.col("id"), 100)
    df.collect()
    assert "SortMergeJoin" in plan(df) and "Broadcast" not in plan(df)


def test_lookups_of_fingerprints_are_never_collected(spark):
    prints = spark.range(1000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("fingerprint"))
    links = near_links(prints, ring_for(1000, 4))
    assert "SortMergeJoin" in plan(links) and "Broadcast" not in plan(links)
