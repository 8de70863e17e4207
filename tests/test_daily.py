"""The whole daily run lands, validates, builds, checks and publishes, day after day."""

from reelstat.plans.daily import daily_run
from reelstat.plans.refresh import read_published
from reelstat.sources import versioned
from tests.conftest import data_dir


def test_runs_on_the_same_folders_publish_again_after_a_blocked_one(spark, scratch):
    tables, target = data_dir("sf0.001"), f"{scratch}/target"
    runs = []
    # The second run is checked as of a day on which the data is too old, so its gate stays shut.
    for as_of in ("2026-04-15", "2027-04-15", "2026-04-15"):
        summary = daily_run(spark, tables, target, f"{scratch}/work", as_of).collect()
        runs.append({row.step: row.rows for row in summary})
    assert [run["published"] for run in runs] == [1, 0, 1]
    assert runs[1]["checks_failed"] > 0
    assert runs[0]["events_landed"] == runs[2]["events_landed"]
    assert runs[0]["events_quarantined"] == runs[2]["events_quarantined"]
    assert len(versioned.committed_versions(spark, target)) == 2
    assert read_published(spark, target).fact.where("visitor_id IS NULL OR date IS NULL").count() == 0
