"""Test each pipeline run against a row-by-row reference parser and SQL model definitions."""

import pytest

from firmtrail.jobs import queries
from firmtrail.jobs.reuse import MODEL_INPUTS
from firmtrail.jobs.runs import Workspace
from firmtrail.jobs.warehouse import MODEL_TABLE_PATHS
from firmtrail.plans.models import Models
from firmtrail.session import run_concurrently
from firmtrail.sources.families import FAMILIES
from firmtrail.sources.tables import read_table
from tests.support import by_hand
from tests.support.compare import assert_matches_definition
from tests.support.made_up import Stopped, read_tables, write_tables


def build_reference_tables(data_dir, out_dir, prefixes):
    """Write reference tables from stored files and new downloads of sources matching `prefixes`."""
    downloads, manifest, stored_files, sections = read_tables(
        data_dir, "downloads", "manifest", "stored_files", "sections"
    )
    selected = [row for row in downloads if row["source_name"].startswith(prefixes)]
    new_downloads = [
        row for row in by_hand.register(selected, manifest) if row["outcome"] == "new"
    ]
    audited = by_hand.audit(manifest + new_downloads, stored_files + new_downloads)
    tables = {
        family.table: by_hand.build_lake_rows(audited, family, filtered=False)
        for family in FAMILIES
    }
    return write_tables(out_dir, tables | {"sections": sections})


@pytest.fixture(scope="module")
def results(spark, messy_dir):
    """Run four jobs concurrently, each in its own workspace, and return the results by job."""
    jobs = [
        queries.daily_register_run,
        queries.monthly_reports_run,
        queries.quarterly_tax_run,
        queries.rebuild_from_raw,
    ]
    result_dfs = run_concurrently(spark, lambda job: job(spark, messy_dir), jobs)
    return dict(zip(jobs, result_dfs, strict=True))


@pytest.mark.parametrize(
    ("job", "prefixes", "model"),
    [
        (queries.daily_register_run, ("register_",), "company_history"),
        (queries.monthly_reports_run, ("reports_", "elements_"), "annual_fundamentals"),
        (queries.quarterly_tax_run, ("tax_",), "company_quarter_facts"),
    ],
)
def test_run_ingests_only_its_source_families(
    results, messy_dir, tmp_path, job, prefixes, model
):
    result_df = results[job]
    assert not result_df.isEmpty()
    assert_matches_definition(
        result_df, build_reference_tables(messy_dir, tmp_path, prefixes), model
    )


def test_rebuild_from_raw(results, messy_dir, tmp_path):
    ledger_df = results[queries.rebuild_from_raw].drop("rule_text", "action")
    assert_matches_definition(
        ledger_df,
        build_reference_tables(messy_dir, tmp_path, ()),
        "data_quality_counts",
    )


def test_scheduled_run_resumes_after_crash(spark, sample_dir, tmp_path, stop_at_commit):
    root = str(tmp_path / "workspace")
    stop_at_commit(2, after=True)
    with pytest.raises(Stopped):
        queries.scheduled_run(spark, sample_dir, root)

    mart_df = queries.scheduled_run(spark, sample_dir, root)
    expected_dir = build_reference_tables(sample_dir, tmp_path / "by hand", ("",))
    assert_matches_definition(mart_df, expected_dir, "sector_region_quarter")

    workspace = Workspace(spark, root)
    assert workspace.snapshots.attempts().count() == len(
        *read_tables(sample_dir, "downloads")
    )
    assert (
        workspace.lake.conversion_log().filter("merge_action <> 'unchanged'").isEmpty()
    )


@pytest.mark.parametrize(
    "name", [name for name in MODEL_TABLE_PATHS if name in MODEL_INPUTS]
)
def test_reusable_model_reads_exactly_its_declared_inputs(spark, empty_dir, name):
    tables_read = set()

    def read_and_record(table):
        tables_read.add(table)
        return read_table(spark, empty_dir, table)

    getattr(Models(read_and_record), name)
    assert tables_read == MODEL_INPUTS[name]
