"""Helpers for aggregating DataFrames with SQL expressions and for unioning them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

TASK_ROWS = 500_000


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by columns or aliased expressions and compute the aliased aggregate expressions."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert `{name: expression}` to a list of aliased SQL expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def sum_exprs(*columns: str) -> list[str]:
    """Return a sum expression for each column, aliased to the column name."""
    return [f"sum({column}) AS {column}" for column in columns]


def collect_aggregates(df: DataFrame, **aggregates: str) -> Row:
    """Run a job to collect one row of aggregates, for driver logic that depends on their values."""
    return df.selectExpr(*alias_exprs(aggregates)).first()


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and limits each task to about `TASK_ROWS` rows.

    Spark would size tasks by compressed bytes, a poor estimate of the memory that a sort needs.
    """
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
