"""Publishing between file systems, and builds without any event."""
from reelstat.operators.star import build_star_schema
from reelstat.plans import dashboard, refresh
from reelstat.sources import fs
from tests.builders import GOLDEN_EVENTS, GOLDEN_SNAPSHOTS, events, snapshots


def test_tables_are_copied_where_they_cannot_be_moved(spark, scratch, monkeypatch):
    star = build_star_schema(events(spark, GOLDEN_EVENTS), snapshots(spark, GOLDEN_SNAPSHOTS))
    refresh.write_star_schema(star, f"{scratch}/staged")
    monkeypatch.setattr(fs, "rename", lambda *args: False)
    refresh.publish(spark, f"{scratch}/staged", f"{scratch}/target")
    published = refresh.read_published(spark, f"{scratch}/target")
    assert published.fact.exceptAll(star.fact).isEmpty()
    assert published.fact.count() == star.fact.count()


def test_no_events_block_publication_but_still_report(spark, scratch):
    star = build_star_schema(events(spark, []), snapshots(spark, GOLDEN_SNAPSHOTS))
    result = refresh.validated_refresh(spark, star, f"{scratch}/target")
    assert result.report.count() == 24 and not result.ok and result.published is None
    assert not fs.exists(spark, f"{scratch}/target")
    assert dashboard.write_dashboard(spark, star, f"{scratch}/out", f"{scratch}/build").count() == 1
