"""Helpers for comparing DataFrames with expected rows and SQL definitions."""

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from firmtrail.definitions import build_definition_sql
from firmtrail.sources.tables import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions (all columns by default) as sorted tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected = list(expected)
    assert len(actual_rows) == len(expected)
    if not actual_rows:
        return
    columns = list(actual_rows[0])
    assert sorted(columns) == sorted(expected[0])

    def sort_rows(rows):
        return sorted(
            ([row[column] for column in columns] for row in rows), key=_sort_key
        )

    for got, wanted in zip(sort_rows(actual_rows), sort_rows(expected), strict=True):
        assert all(map(_is_close, got, wanted)), f"{columns}\n got {got}\n not {wanted}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.sql(f"create view {name} as from '{data_dir}/{name}.parquet'")
    return connection


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(build_definition_sql(name)).to_arrow_table()


def get_sql_definition_rows(data_dir: str, name: str) -> list[dict]:
    return run_sql_definition(data_dir, name).to_pylist()


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    result = connect_duckdb(data_dir).sql(query)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    ]
    assert actual.dtypes == list(zip(result.columns, expected_types, strict=True))
    assert_same_rows(actual, result.to_arrow_table().to_pylist())


def assert_matches_definition(actual: DataFrame, data_dir: str, name: str) -> None:
    assert_matches_sql(actual, data_dir, build_definition_sql(name))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row):
    """Build a nulls-last sort key, rounding doubles so floating-point error does not reorder rows."""
    rounded = (
        float(f"{value:.6e}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, value) for value in rounded]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
