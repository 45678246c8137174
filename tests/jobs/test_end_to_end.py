"""Run two days of downloads through the full pipeline and check against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from firmtrail.jobs.runs import Workspace
from firmtrail.jobs.warehouse import TABLE_INPUTS, Build, BuildValidationError
from firmtrail.plans.staging import RejectedRowError
from firmtrail.serving import queries
from firmtrail.sources.families import ELEMENTS, FAMILIES, REGISTER
from firmtrail.storage.lease import writer_lease
from firmtrail.storage.tables import Transaction, ConcurrentWriteError
from tests.support import two_releases
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    collect_sorted_values,
)
from tests.support.made_up import (
    SECTIONS,
    Stopped,
    make_download_row,
    make_df,
    make_source_file,
    sha256,
)
from tests.support.two_releases import (
    CLOSED_CODE,
    CONFLICTING_CODE,
    LEADING_ZERO_CODE,
    LIQUIDATING_CODE,
    REFILED_CODE,
    REVISED_CODE,
)

APRIL, JULY = date(2026, 4, 11), date(2026, 7, 11)


def run(workspace, downloads, **options):
    spark = workspace.spark
    input_dfs = make_df(spark, "downloads", downloads), make_df(
        spark, "sections", SECTIONS
    )
    return workspace.run(*input_dfs, now=datetime(2026, 7, 12), **options)


def to_json_rows(df):
    return df.selectExpr("to_json(struct(*)) AS row")


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("workspace")))
    workspace.register(
        make_df(spark, "downloads", two_releases.downloads(is_later=False))
    )
    assert workspace.convert() == 5
    assert run(workspace, two_releases.downloads(is_later=True)).is_published
    return workspace


@pytest.fixture(scope="module")
def served(workspace):
    version = workspace.serving.current()

    def read_mart(name, registry_code=None):
        df = version.read(f"marts/{name}")
        return df.filter(f"registry_code = '{registry_code}'") if registry_code else df

    return read_mart


def test_unchanged_files_are_stored_once(served):
    catalogue_df = served("snapshot_catalogue")
    assert collect_sorted_values(
        catalogue_df.groupBy("source_name", "is_converted").count()
    ) == [
        ("elements_all_2025", True, 1),
        ("register_all", True, 2),
        ("reports_all", True, 1),
        ("tax_current_all", True, 2),
        ("tax_history_all", True, 2),
    ]


def test_status_change_and_deregistration_create_history_versions(served):
    columns = ["version_number", "valid_from", "valid_to", "is_present", "status_code"]
    first_version = (1, APRIL, JULY, True, "R")
    history = {
        code: collect_sorted_values(served("company_history", code), *columns)
        for code in (LIQUIDATING_CODE, CLOSED_CODE)
    }
    assert history[LIQUIDATING_CODE] == [first_version, (2, JULY, None, True, "L")]
    assert history[CLOSED_CODE] == [first_version, (2, JULY, None, False, None)]


def test_deregistered_company_retains_quarterly_facts(served):
    quarters_df = served("company_quarter_facts", CLOSED_CODE)
    assert collect_sorted_values(
        quarters_df, "count(turnover)", "some(is_in_latest_release)"
    ) == [(17, False)]
    coverage_df = served("register_join_coverage", CLOSED_CODE)
    assert collect_sorted_values(coverage_df, "match_reason") == [
        ("left register after first snapshot",)
    ]


def test_revision_is_recorded_and_applied(served):
    summary_df = served("revisions_summary")
    assert collect_sorted_values(summary_df, "metric", "n_revisions", "net_delta") == [
        ("turnover", 1, 555)
    ]
    quarter_df = served("company_quarter_facts", REVISED_CODE).filter(
        "year_quarter = 20261"
    )
    assert collect_sorted_values(quarter_df, "turnover") == [(22655,)]


def test_nulls_and_leading_zeros_are_preserved(served):
    quarter_df = served("company_quarter_facts", LEADING_ZERO_CODE).filter(
        "year_quarter = 20252"
    )
    assert collect_sorted_values(quarter_df, "employees", "region_group") == [
        (None, "Harju (excl. Tallinn)")
    ]


def test_fundamentals_use_filled_report_and_set_conflicts_to_null(served):
    assert collect_sorted_values(
        served("annual_fundamentals", REFILED_CODE), "revenue"
    ) == [(Decimal(156_000),)]
    conflicting_df = served("annual_fundamentals", CONFLICTING_CODE)
    assert collect_sorted_values(
        conflicting_df, "current_liabilities", "n_conflicting_elements"
    ) == [(None, 1)]


def test_company_timeline_filter_is_pushed_down(spark, workspace):
    timeline_df = queries.company_register_timelines(
        spark, workspace.serving.root, CLOSED_CODE
    )
    assert collect_sorted_values(timeline_df, "sort_position", "is_present") == [
        (1, True),
        (2, False),
    ]
    assert f"EqualTo(registry_code,{CLOSED_CODE})" in get_final_plan(timeline_df)
    assert (
        queries.company_quarter_timelines(
            spark, workspace.serving.root, CLOSED_CODE
        ).count()
        == 17
    )


def test_build_stores_table_checks(workspace):
    checks_df = Build(workspace.warehouse.current()).table_checks()
    assert collect_sorted_values(
        checks_df, "count(DISTINCT table_name)", "every(passed)"
    ) == [(17, True)]


def test_personal_records_are_counted_but_stored_only_in_raw_files(workspace, served):
    ledger_df = served("data_quality_ledger").filter("rule_number = 1")
    assert collect_sorted_values(ledger_df, "affected", "out_of") == [(6, 72)]
    for path in Path(workspace.root).rglob("*.parquet"):
        assert two_releases.PERSON_NAME not in str(
            pq.ParquetFile(path).read().to_pylist()
        )


def test_malformed_row_is_quarantined_or_fails_strict_build(spark, workspace):
    rejected_df = workspace.warehouse.current().read("quarantine/report_rows")
    assert collect_sorted_values(rejected_df, "source_row", "inline(faults)") == [
        (7, "fiscal_year", "2024/25", "malformed")
    ]
    with pytest.raises(RejectedRowError, match="2024/25"):
        workspace.build(make_df(spark, "sections", SECTIONS), strict=True)


def test_freshness_reports_stale_sources(workspace):
    stale_df = workspace.freshness(datetime(2026, 7, 12)).rows.filter(
        "freshness = 'error'"
    )
    assert collect_sorted_values(
        stale_df, "source_name", "check_age_days", "content_age_days"
    ) == [
        ("elements_all_2025", 0.8, 91.8),
        ("reports_all", 0.8, 91.8),
    ]


def test_incomplete_download_aborts_run_by_default(workspace):
    truncated_download = make_download_row(
        20, "register_all", "2026-07-12", b"PK", content_length=900
    )
    other_family_download = make_download_row(21, "tax_new", "2026-07-12", b"a\n")
    status = run(
        workspace, [truncated_download, other_family_download], families=[REGISTER]
    )
    assert status.build is None
    assert collect_sorted_values(
        status.failures.rows, "step", "source_name", "problem"
    ) == [("register", "register_all", "incomplete")]
    assert workspace.snapshots.attempts().filter("source_name = 'tax_new'").count() == 0


def test_concurrent_run_is_rejected(spark, workspace):
    with writer_lease(spark, workspace.root), pytest.raises(ConcurrentWriteError):
        run(workspace, [])


def test_write_steps_are_rejected_while_lease_is_held(spark, workspace):
    steps = {
        workspace.register: [make_df(spark, "downloads", [])],
        workspace.convert: [],
        workspace.convert_folder: [workspace.root, ELEMENTS],
        workspace.build: [make_df(spark, "sections", SECTIONS)],
        workspace.publish: [],
    }
    for step, args in steps.items():
        with writer_lease(spark, workspace.root), pytest.raises(ConcurrentWriteError):
            step(*args)


def test_crash_before_publish_commit_preserves_serving_version(
    workspace, stop_at_commit
):
    previous_serving = workspace.serving.current()
    stop_at_commit()
    with pytest.raises(Stopped):
        workspace.publish(despite_checks=True)
    assert workspace.serving.current() == previous_serving


def test_invalid_register_file_is_built_but_not_published(
    spark, workspace, monkeypatch
):
    previous_serving = workspace.serving.current()
    previous_build = workspace.warehouse.current()
    previous_lake = workspace.lake.tables.current()
    files_read = set()
    original_replace = Transaction.replace

    def replace_and_record_inputs(transaction, name, df):
        files_read.update(df.inputFiles())
        return original_replace(transaction, name, df)

    monkeypatch.setattr(Transaction, "replace", replace_and_record_inputs)
    nearly_empty_file = make_source_file(
        REGISTER, [{"registry_code": REVISED_CODE}] * 2 + [{"street": "No code"}]
    )
    status = run(
        workspace,
        [
            make_download_row(30, "register_all", "2026-07-12", nearly_empty_file),
            make_download_row(31, "reports_all", "2026-07-12", b"<html>"),
        ],
    )
    assert not status.is_published
    assert collect_sorted_values(
        status.failures.rows, "step", "source_name", "problem"
    ) == [
        ("check", None, "1 failed"),
        ("convert", "reports_all", "bad_archive"),
        ("freshness", "elements_all_2025", "stale"),
    ]
    assert (
        workspace.lake.conversion_log().filter("merge_action <> 'unchanged'").count()
        == 1
    )
    with pytest.raises(BuildValidationError):
        workspace.publish()
    assert workspace.serving.current() == previous_serving

    # Only the register had new data, so the other families' expensive tables were not rebuilt.
    build = status.build.version
    rebuilt = [
        name
        for name in TABLE_INPUTS
        if build.folders(name) != previous_build.folders(name)
    ]
    assert rebuilt == [
        "intermediate/company_history",
        "marts/company_quarter_facts",
        "marts/company_dimension",
        "marts/register_join_coverage",
        "quarantine/register_rows",
    ]
    assert (
        status.build.model("company_dimension").filter("is_in_register_now").count()
        == 1
    )
    assert not [
        path for path in workspace.unused_folders(1) if path.endswith("/element_values")
    ]

    # The incremental build read only the new day's lake rows but still matches a full rebuild.
    old_folders = [
        folder for family in FAMILIES for folder in previous_lake.folders(family.table)
    ]
    assert [
        path for path in files_read if "/lake/" in path and "/register_rows/" in path
    ]
    assert not [path for path in files_read for folder in old_folders if folder in path]
    full_build = workspace.build(
        make_df(spark, "sections", SECTIONS), in_full=True
    ).version
    assert full_build.tables.keys() == build.tables.keys()
    for name in full_build.tables:
        assert_same_rows(
            to_json_rows(build.read(name)),
            collect_rows(to_json_rows(full_build.read(name))),
        )


def test_rebuild_includes_large_file_folders(spark, tmp_path):
    path = tmp_path / "large" / "elements_all_2025" / "2026-04-11" / "data.zip"
    path.parent.mkdir(parents=True)
    path.write_bytes(two_releases.make_element_file())
    workspace = Workspace(spark, str(tmp_path / "root"))
    workspace.lake.convert_folder(str(tmp_path / "large"), ELEMENTS)

    status = workspace.rebuild(make_df(spark, "sections", SECTIONS))
    assert collect_sorted_values(
        status.build.model("element_values"), "count(*)", "sum(n_rows)"
    ) == [(6, 7)]
    catalogue = collect_sorted_values(
        status.build.model("snapshot_catalogue"), "sha256", "rows_total"
    )
    assert catalogue == [(sha256(two_releases.make_element_file()), 7)]
    assert collect_sorted_values(workspace.freshness().rows, "source_name") == [
        ("elements_all_2025",)
    ]
    path.write_bytes(b"")
    assert collect_sorted_values(workspace.verify().rows, "problem") == [
        ("size_mismatch",)
    ]
