"""Data quality checks run in Spark. All row-level checks on a table share a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.functions.text import comma_separated, literal, is_in
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.reshape import unpivot_groups


@dataclass(frozen=True)
class RowCheck:
    """A check that every row in `scope` satisfies the `holds` predicate; a null result fails."""

    name: str
    holds: str
    scope: str = "true"

    @property
    def fails(self) -> str:
        """A SQL predicate that is true for rows failing the check; never null."""
        return f"(({self.scope}) IS TRUE AND ({self.holds}) IS NOT TRUE)"


def not_null(column: str) -> RowCheck:
    """Build a check that the column is not null."""
    return RowCheck(f"{column}_not_null", f"{column} IS NOT NULL")


def accepted_values(
    column: str, values: Iterable[str], name: str | None = None
) -> RowCheck:
    """Build a check that the column is null or one of `values`."""
    return RowCheck(
        name or f"{column}_accepted", f"{column} IS NULL OR {is_in(column, values)}"
    )


def aggregate_checks(df: DataFrame, counts: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Compute check results from `{name: (checked, failed)}` aggregate expressions in one pass.

    Check results have `check_name`, `n_checked`, `n_failed` and `passed`, even for an empty table.
    """
    agg_exprs, groups = [], {}
    for i, (name, (checked, failed)) in enumerate(counts.items()):
        agg_exprs += [f"{checked} AS _checked_{i}", f"{failed} AS _failed_{i}"]
        groups[name] = {"n_checked": f"_checked_{i}", "n_failed": f"_failed_{i}"}
    results = unpivot_groups(df.selectExpr(*agg_exprs), [], "check_name", groups)
    return results.selectExpr("*", "n_failed = 0 AS passed")


def check_rows(df: DataFrame, checks: Iterable[RowCheck]) -> DataFrame:
    """Run the row-level checks and return one result per check."""
    return aggregate_checks(
        df,
        {
            check.name: (f"count_if({check.scope})", f"count_if({check.fails})")
            for check in checks
        },
    )


def get_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each failing row once per failed check, labelled with `check_name`."""
    failed_checks = comma_separated(
        value_if(literal(check.name), check.fails) for check in checks
    )
    return (
        df.filter(" OR ".join(check.fails for check in checks))
        .selectExpr(f"explode(array({failed_checks})) AS check_name", "*")
        .filter("check_name IS NOT NULL")
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in `n_rows`."""
    return aggregate(df, key, "count(*) AS n_rows").filter("n_rows > 1")


def check_unique(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Check key uniqueness, counting distinct keys as checked and duplicate keys as failed."""
    key_counts = aggregate(df, key, "count(*) AS n_rows")
    return check_rows(key_counts, [RowCheck(name, "n_rows = 1")])


def check_table(
    df: DataFrame, key: Sequence[str], checks: Sequence[RowCheck]
) -> DataFrame:
    """Run the row-level checks and the 'key_unique' check in a single table scan."""
    agg_exprs = ["count(*) AS n_rows"]
    counts = {"key_unique": ("count(*)", "count_if(n_rows > 1)")}
    for i, check in enumerate(checks):
        checked = f"_in_scope_{i}"
        failed = f"_failing_{i}"
        agg_exprs += [
            f"count_if({check.scope}) AS {checked}",
            f"count_if({check.fails}) AS {failed}",
        ]
        counts[check.name] = (
            f"coalesce(sum({checked}), 0)",
            f"coalesce(sum({failed}), 0)",
        )
    return aggregate_checks(aggregate(df, key, *agg_exprs), counts)


def check_references(df: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Check referential integrity of rows with a non-null key; those missing from `parent` fail.

    Rows are aggregated by key before the join, so a hot key is looked up only once.
    """
    key_counts = aggregate(
        df.filter(f"{column} IS NOT NULL"), [column], "count(*) AS n_rows"
    )
    parent_keys = parent.selectExpr(column, "true AS is_known").distinct()
    counts = ("coalesce(sum(n_rows), 0)", "coalesce(sum(if(is_known, 0, n_rows)), 0)")
    return aggregate_checks(
        key_counts.join(parent_keys, column, "left"), {f"{column}_listed": counts}
    )


def check_row_count(
    source: DataFrame, derived: DataFrame, name: str, factor: int = 1
) -> DataFrame:
    """Check for `factor` derived rows per source row; `n_failed` is the absolute difference."""
    combined = union_all(
        [
            source.selectExpr(f"{factor} AS expected", "0 AS found"),
            derived.selectExpr("0 AS expected", "1 AS found"),
        ]
    )
    counts = ("coalesce(sum(expected), 0)", "coalesce(abs(sum(expected - found)), 0)")
    return aggregate_checks(combined, {name: counts})
