"""Test that incremental updates are idempotent when rerun or resumed after a crash."""

import pytest

from firmtrail.jobs.incremental import LateSnapshotError
from firmtrail.jobs.queries import history_incremental_merge, latest_quarters_upsert
from firmtrail.storage.tables import TableGroup
from tests.support.compare import assert_matches_definition, collect_sorted_values
from tests.support.made_up import Stopped, read_tables, make_snapshot_rows, write_tables

JOBS = [history_incremental_merge, latest_quarters_upsert]


@pytest.mark.parametrize("job", JOBS)
def test_update_resumes_after_crash_and_is_idempotent(
    spark, messy_dir, tmp_path, stop_at_commit, job
):
    root = str(tmp_path)
    stop_at_commit(2)
    with pytest.raises(Stopped):
        job(spark, messy_dir, root)
    job(spark, messy_dir, root)
    assert_matches_definition(job(spark, messy_dir, root), messy_dir, job.__name__)
    assert TableGroup(spark, root).current().number == 2


@pytest.mark.parametrize("job", JOBS)
def test_initial_load_into_empty_table(spark, messy_dir, tmp_path, job):
    register_rows, tax_rows = read_tables(messy_dir, "register_rows", "tax_rows")
    single_date_tables = {
        "register_rows": [
            row for row in register_rows if row["snapshot_id"] == "2026-04-01"
        ],
        "tax_rows": [row for row in tax_rows if row["data_date"] == "10.04.2026"],
    }
    data_dir = write_tables(tmp_path, single_date_tables)
    assert_matches_definition(job(spark, data_dir), data_dir, job.__name__)


def test_upserts_reissued_and_late_arriving_releases(spark, tmp_path):
    def make_release(snapshot_id, data_date, turnover):
        record = {"registry_code": "1", "taxpayer_type": "Company", "tax_year": "2025"}
        record |= {"data_date": data_date, "turnover_q1": turnover}
        return make_snapshot_rows("tax_a", snapshot_id, [record])

    root = str(tmp_path / "root")
    rows = make_release("2026-01-10", "10.01.2026", "50") + make_release(
        "2026-07-10", "10.07.2026", "100"
    )
    latest_quarters_upsert(
        spark, write_tables(tmp_path / "before", {"tax_rows": rows}), root
    )

    rows += make_release("2026-07-12", "10.07.2026", "999") + make_release(
        "2026-07-13", "10.04.2026", "999"
    )
    data_dir = write_tables(tmp_path / "after", {"tax_rows": rows})
    result_df = latest_quarters_upsert(spark, data_dir, root)
    assert_matches_definition(result_df, data_dir, "latest_quarters_upsert")
    q1_rows = collect_sorted_values(
        result_df.filter("quarter = 1"), "turnover", "n_releases_seen", "merge_action"
    )
    assert q1_rows == [(999, 3, "confirmed")]


def test_merges_same_day_snapshot_and_rejects_earlier_date(spark, tmp_path):
    root = str(tmp_path / "root")
    rows = make_snapshot_rows("register_a", "2026-06-29", [{"registry_code": "1"}])

    def merge_snapshot(snapshot_id, code):
        rows.extend(
            make_snapshot_rows("register_a", snapshot_id, [{"registry_code": code}])
        )
        data_dir = write_tables(tmp_path / snapshot_id, {"register_rows": rows})
        result_df = history_incremental_merge(spark, data_dir, root)
        assert_matches_definition(result_df, data_dir, "history_incremental_merge")
        return result_df

    assert merge_snapshot("2026-06-30", "2").count() == 3
    assert collect_sorted_values(
        merge_snapshot("2026-06-30T150000Z", "1"), "merge_action"
    ) == [("extended",)]
    with pytest.raises(LateSnapshotError):
        merge_snapshot("2026-06-28", "1")
