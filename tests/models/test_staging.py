"""Test that each source row has exactly one outcome: dropped for privacy, quarantined or typed."""

import pytest

from firmtrail.plans import queries
from firmtrail.plans.staging import RejectedRowError
from firmtrail.sources.tables import ROW_KEY
from firmtrail.storage.tables import TableGroup
from tests.support.compare import (
    get_sql_definition_rows,
    collect_rows,
    collect_sorted_values,
)
from tests.support.made_up import read_tables, make_snapshot_rows, write_tables

TYPED_QUERIES = {
    "register_rows": queries.register_typed,
    "tax_rows": queries.tax_years_typed,
    "report_rows": queries.reports_typed,
    "element_rows": queries.elements_typed,
}


@pytest.mark.parametrize("table", TYPED_QUERIES)
def test_each_retained_row_is_typed_or_quarantined_unchanged(
    spark, messy_dir, tmp_path, table
):
    typed_keys = collect_sorted_values(
        TYPED_QUERIES[table](spark, messy_dir, root=str(tmp_path)), *ROW_KEY
    )
    quarantine_df = TableGroup(spark, str(tmp_path / table)).current().read("rejected")

    counts = get_sql_definition_rows(messy_dir, "privacy_filtered_lake")
    expected_count = sum(
        row["rows_kept"] for row in counts if row["table_name"] == table
    )
    output_keys = typed_keys + collect_sorted_values(quarantine_df, *ROW_KEY)
    assert len(set(output_keys)) == len(output_keys) == expected_count

    [source_rows] = read_tables(messy_dir, table)
    rejected_rows = collect_rows(quarantine_df.drop("faults"))
    assert rejected_rows
    assert all(row in source_rows for row in rejected_rows)


def test_strict_mode_raises_on_invalid_value_unless_privacy_filtered(spark, tmp_path):
    def write_tax_table(folder, taxpayer_type):
        valid_row = {
            "registry_code": "01",
            "tax_year": "2025",
            "data_date": "10.7.2026",
        }
        invalid_row = valid_row | {
            "turnover_q1": "17.5",
            "taxpayer_type": taxpayer_type,
        }
        rows = make_snapshot_rows(
            "tax_a",
            "2026-07-11",
            [valid_row | {"taxpayer_type": "Company"}, invalid_row],
        )
        return write_tables(tmp_path / folder, {"tax_rows": rows})

    assert (
        queries.tax_years_typed(
            spark, write_tax_table("a", "Non-resident"), strict=True
        ).count()
        == 1
    )
    with pytest.raises(RejectedRowError, match="turnover_q1"):
        queries.tax_years_typed(spark, write_tax_table("b", "Company"), strict=True)
