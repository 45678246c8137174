"""Test ingestion from the landing directory to the lake across runs. All records are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from firmtrail.cli import main
from firmtrail.jobs.runs import Workspace
from firmtrail.sources.families import TAX
from tests.support.compare import collect_sorted_values
from tests.support.made_up import make_source_file, sha256

COMPANY = {"taxpayer_type": "Company"}
PERSON = {"taxpayer_type": "Self-employed person"}
FIRST_TAX_FILE = make_source_file(TAX, [PERSON, COMPANY, COMPANY, PERSON])
LATE_TAX_FILE = make_source_file(TAX, [PERSON])
CUTOFF = date(2026, 3, 31)


def test_ingest_reports_every_delivery_without_storing_duplicates(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "root")
    declarations = []
    (landing_dir / "tax_a").mkdir(parents=True)

    def add_delivery(day, content, declared_length):
        path = f"tax_a/{len(declarations)}.csv"
        declarations.append(
            {
                "landed_path": path,
                "download_id": len(declarations),
                "retrieved_at": datetime(2026, 4, day),
                "cutoff_date": CUTOFF,
                "content_length": declared_length,
            }
        )
        if content is not None:
            (landing_dir / path).write_bytes(content)

    def run_ingest(run_name):
        table_path = str(tmp_path / f"{run_name}.parquet")
        out_dir = str(tmp_path / run_name)
        pq.write_table(pa.Table.from_pylist(declarations), table_path)
        options = [
            "--downloads",
            str(landing_dir),
            "--declarations",
            table_path,
            "--out",
            out_dir,
        ]
        assert main(["ingest", "--root", root, *options]) == 1
        columns = ["file_name", "outcome", "rows_total", "rows_kept", "last_kept_row"]
        return collect_sorted_values(
            spark.read.parquet(out_dir), *columns, "held_download_id = 0"
        )

    for content in (FIRST_TAX_FILE, FIRST_TAX_FILE, FIRST_TAX_FILE[:-1], b"", None):
        add_delivery(10, content, len(FIRST_TAX_FILE))
    first_rows = [
        ("0.csv", "new", 4, 2, 3, True),
        ("1.csv", "unchanged", None, None, None, True),
        *((f"{i}.csv", "incomplete", None, None, None, None) for i in (2, 3, 4)),
    ]
    assert run_ingest("first") == first_rows

    add_delivery(1, LATE_TAX_FILE, len(LATE_TAX_FILE))
    (landing_dir / "tax_a" / "undeclared.csv").write_bytes(b'"open')
    new_rows = [
        ("5.csv", "new", 1, 0, None, False),
        ("undeclared.csv", "new", *[None] * 3, False),
    ]
    assert run_ingest("second") == first_rows + new_rows

    workspace = Workspace(spark, root)
    lineage = collect_sorted_values(
        workspace.lake.rows(TAX), "file_sha256", "cutoff_date", "source_row"
    )
    assert lineage == [
        (sha256(FIRST_TAX_FILE), CUTOFF, 2),
        (sha256(FIRST_TAX_FILE), CUTOFF, 3),
    ]
    catalogue_df = workspace.status.current().read("snapshot_catalogue")
    assert collect_sorted_values(catalogue_df, "is_converted") == [
        (False,),
        (True,),
        (True,),
    ]
