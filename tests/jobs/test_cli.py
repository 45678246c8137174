"""Test individual pipeline steps through the CLI, as a scheduler would invoke them."""

import pytest

from firmtrail.cli import main
from firmtrail.jobs.runs import Workspace
from firmtrail.streaming.checks import CheckActivityStream
from tests.support import two_releases
from tests.support.compare import assert_matches_definition, collect_sorted_values
from tests.support.made_up import (
    SECTIONS,
    to_csv_bytes,
    make_download_row,
    write_tables,
)


@pytest.fixture(autouse=True)
def active_session(spark):
    return spark


def test_steps_run_from_landing_to_serving(tmp_path, capsys):
    for row in two_releases.downloads(is_later=False):
        path = tmp_path / "landed" / row["source_name"] / row["file_name"]
        path.parent.mkdir(parents=True)
        path.write_bytes(row["content"])
    sections_path = tmp_path / "sections.csv"
    sections_path.write_bytes(
        to_csv_bytes([SECTIONS[0], *(row.values() for row in SECTIONS)], ",")
    )
    root_args = ["--root", str(tmp_path / "root")]

    assert main(["register", *root_args, "--downloads", str(tmp_path / "landed")]) == 0
    assert main(["verify", *root_args]) == 0
    assert main(["convert", *root_args]) == 0
    assert main(["build", *root_args, "--sections", str(sections_path)]) == 0
    assert main(["freshness", *root_args]) == 0
    assert main(["publish", *root_args]) == 0
    assert "|marts|company_dimension|6|18|" in capsys.readouterr().out.replace(" ", "")


def test_detected_problems_return_nonzero_exit_code(spark, messy_dir, tmp_path):
    workspace_args = ["--root", str(tmp_path), "--earlier", messy_dir]
    assert (
        main(["discover", f"{messy_dir}/publisher_pages.parquet", "--years", "2025"])
        == 1
    )
    assert main(["verify", *workspace_args, "--out", str(tmp_path / "problems")]) == 1
    problems_df = spark.read.parquet(str(tmp_path / "problems"))
    assert_matches_definition(problems_df, messy_dir, "verify_snapshot_store")
    assert main(["convert", *workspace_args, "--source", "tax_b"]) == 1
    assert main(["freshness", *workspace_args]) == 1


def test_stream_processes_backlog_in_micro_batches(spark, messy_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    spark.read.parquet(f"{messy_dir}/check_log.parquet").repartition(2).write.parquet(
        landing_dir
    )
    options = ["--root", str(tmp_path), "--files-per-batch", "1"]
    assert main(["stream", "check-activity", landing_dir, *options]) == 0

    stream = CheckActivityStream(spark, str(tmp_path))
    assert stream.tables.current().number == 2
    assert_matches_definition(stream.result(), messy_dir, "weekly_check_activity")


def test_query_writes_result_to_parquet(spark, messy_dir, tmp_path):
    assert (
        main(["query", "tax_source_checks", messy_dir, "--out", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def test_query_accepts_only_supported_options(spark, sample_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    assert (
        main(
            ["query", "sector_ranking", sample_dir, "--year", "2023", "--out", out_dir]
        )
        == 0
    )
    assert collect_sorted_values(
        spark.read.parquet(out_dir).select("fiscal_year").distinct()
    ) == [(2023,)]
    with pytest.raises(SystemExit, match="terms"):
        main(["query", "sector_ranking", sample_dir, "--term", "a"])


def test_register_filters_element_files_by_year(spark, tmp_path):
    sources = ["elements_a_2024", "elements_a_2025", "tax_a"]
    downloads = [
        make_download_row(i, source, "2026-09-24", b"A")
        for i, source in enumerate(sources)
    ]
    data_dir = write_tables(tmp_path, {"downloads": downloads})
    root = str(tmp_path / "root")
    options = ["--downloads", f"{data_dir}/downloads.parquet", "--years", "2025"]
    assert main(["register", "--root", root, *options]) == 0
    registered = collect_sorted_values(Workspace(spark, root).manifest(), "source_name")
    assert registered == [("elements_a_2025",), ("tax_a",)]
