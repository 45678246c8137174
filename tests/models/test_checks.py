"""Tests for data quality ledger counts and for detection of corrupted tables by model checks."""

import pytest

from firmtrail.plans.models import Models
from firmtrail.quality import gate, queries
from firmtrail.quality.table_checks import TABLE_CONTRACTS, check_tables
from firmtrail.serving.queries import data_quality_ledger
from firmtrail.storage.scratch import materialize
from tests.support.compare import (
    assert_matches_definition,
    get_sql_definition_rows,
    run_sql_definition,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def sound_tables(spark, sample_dir):
    """Build valid model tables from their SQL definitions."""
    definitions = {
        name: name
        for name in ["tax_years_typed", *TABLE_CONTRACTS]
        if name != "sections"
    }
    definitions["data_quality_ledger"] = "data_quality_counts"
    tables = {
        name: spark.createDataFrame(run_sql_definition(sample_dir, definition))
        for name, definition in definitions.items()
    }
    return tables | {"sections": Models.in_folder(spark, sample_dir).sections}


def test_ledger_counts_match_sql_definition(spark, data_dir):
    ledger_df = data_quality_ledger(spark, data_dir)
    assert_matches_definition(
        ledger_df.drop("rule_text", "action"), data_dir, "data_quality_counts"
    )


def test_all_models_satisfy_contracts_on_messy_input(spark, messy_dir):
    results = collect_sorted_values(queries.table_checks(spark, messy_dir))
    assert all(passed for *_, passed in results)
    n_keys = {
        table: n_checked
        for table, check, n_checked, *_ in results
        if check == "key_unique"
    }
    assert n_keys.pop("data_quality_ledger") == 14
    assert n_keys.pop("sections") == 4
    assert n_keys == {
        name: len(get_sql_definition_rows(messy_dir, name)) for name in n_keys
    }


def test_checks_do_not_materialize_element_labels_or_all_quarter_releases(
    spark, empty_dir, monkeypatch
):
    materialized_columns = set()

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr("firmtrail.plans.models.materialize", materialize_spy)
    queries.table_checks(spark, empty_dir)
    assert "resolution" in materialized_columns
    assert not materialized_columns & {
        "element_label",
        "first_statement_name",
        "is_published",
    }


def test_checks_detect_corrupted_tables(sound_tables):
    # Inject defects: missing rows, a duplicate key, an unknown sector and no history tombstones.
    facts_df = sound_tables["company_quarter_facts"]
    corrupted_tables = sound_tables | {
        "tax_quarters_all_releases": sound_tables["tax_quarters_all_releases"].filter(
            "has_any_value"
        ),
        "company_quarter_facts": facts_df.union(facts_df.limit(1)).replace(
            "F", "Z", "section_code"
        ),
        "company_history": sound_tables["company_history"].filter("is_present"),
    }

    def get_failures(results_df, *columns):
        return set(collect_sorted_values(results_df.filter("NOT passed"), *columns))

    def get_gate_failures(tables):
        return get_failures(
            gate.model_checks(Models(tables.get, given=tables)), "check_name"
        )

    assert get_gate_failures(corrupted_tables) - get_gate_failures(sound_tables) == {
        ("unpivot_rows",),
        ("fact_rows",),
        ("history_sound",),
    }
    assert get_failures(check_tables(corrupted_tables), "table_name", "check_name") == {
        ("company_quarter_facts", "key_unique"),
        ("company_quarter_facts", "section_code_listed"),
    }
