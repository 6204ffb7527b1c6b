import pytest

from rosterlens.analytics import changes, history
from rosterlens.analytics.history import update_site_register, update_span_history
from rosterlens.plans.catalog import load_sql, named_queries
from rosterlens.sources.snapshots import read_snapshots
from tests.support.compare import assert_matches_sql

UPDATE_FUNCTIONS = {
    "merge_site_register": update_site_register,
    "cohort_span_history": update_span_history,
}


@pytest.mark.parametrize("name", UPDATE_FUNCTIONS)
def test_copies_can_be_announced_in_any_order_and_again(
    spark, awkward_dir, tmp_path, name
):
    snapshots = read_snapshots(spark, awkward_dir)
    update = UPDATE_FUNCTIONS[name]
    for announced in ([2], [2, 5, 8], [1, 2, 5, 8], [1, 2, 5, 7, 8], snapshots.ids):
        stored = update(snapshots.only(announced), str(tmp_path))
    assert_matches_sql(stored, load_sql(name), awkward_dir)
    assert sorted(update(snapshots, str(tmp_path)).inputFiles()) == sorted(
        stored.inputFiles()
    )


@pytest.mark.parametrize("name", UPDATE_FUNCTIONS)
def test_a_merge_that_stopped_halfway_is_redone(spark, awkward_dir, tmp_path, name):
    snapshots = read_snapshots(spark, awkward_dir)
    update = UPDATE_FUNCTIONS[name]
    update(snapshots.only([1, 2]), str(tmp_path))
    update(snapshots.only([1, 2, 4, 5]), str(tmp_path))
    [commit] = tmp_path.glob("*/merged_snapshots/full_4/_SUCCESS")
    commit.unlink()
    assert_matches_sql(update(snapshots, str(tmp_path)), load_sql(name), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "summary_by_snapshot",
        "snapshot_row_changes",
        "track_transitions",
        *UPDATE_FUNCTIONS,
    ],
)
def test_a_long_history_is_taken_in_stretches(spark, awkward_dir, monkeypatch, name):
    for module in (changes, history):
        monkeypatch.setattr(module, "COPIES_PER_PASS", 4)
    assert_matches_sql(
        named_queries()[name](spark, awkward_dir), load_sql(name), awkward_dir
    )
