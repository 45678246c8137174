"""Helpers for counting, logging and storing check failures."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmtrail.storage.scratch import materialize
from firmtrail.storage.tables import TableGroup

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A materialized result and its failure count."""

    rows: DataFrame
    n_failures: int = 0


def count_failures(df: DataFrame, subject: str, failure_condition: str = "true") -> int:
    """Count the rows matching `failure_condition` and log an error if there are any."""
    n_failures = df.filter(failure_condition).count()
    if n_failures:
        logger.error("%s: %d", subject, n_failures)
    return n_failures


def build_report(
    df: DataFrame, subject: str, failure_condition: str = "true"
) -> Report:
    """Materialize `df` to avoid recomputing it, then count and log its failures."""
    materialized_df = materialize(df)
    return Report(
        materialized_df, count_failures(materialized_df, subject, failure_condition)
    )


def store_report(
    tables: TableGroup, name: str, failures: DataFrame, subject: str
) -> Report:
    """Commit `failures` as a table, and log its row count and path if it is not empty."""
    transaction = tables.change()
    stored_df = transaction.replace(name, failures)
    transaction.commit()
    return Report(
        stored_df,
        count_failures(stored_df, f"{subject}, listed in {transaction.path_of(name)}"),
    )
