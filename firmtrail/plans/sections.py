"""Joins against the business sector lookup table.

The table is a fixed classification of 21 rows that does not grow with the data, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.places import UNKNOWN_PLACE
from firmtrail.operators.frames import aggregate

UNKNOWN_SECTION = "?"
UNKNOWN_SECTION_NAME = "Unknown sector"

# Fill null grouping keys so that no row is dropped from a report.
SECTION_OR_UNKNOWN = f"coalesce(section_code, '{UNKNOWN_SECTION}') AS section_code"
REGION_OR_UNKNOWN = f"coalesce(region_group, '{UNKNOWN_PLACE}') AS region_group"


def with_section_code(df: DataFrame, sections_df: DataFrame) -> DataFrame:
    """Add `section_code` by exact `activity_name` match, or null, without duplicating rows."""
    # Coalesce the lookup table to one partition to aggregate it without a shuffle.
    codes_df = aggregate(
        sections_df.coalesce(1), ["activity_name"], "min(section_code) AS section_code"
    )
    return df.join(F.broadcast(codes_df), "activity_name", "left")


def with_section_name(df: DataFrame, sections_df: DataFrame) -> DataFrame:
    """Insert `section_name` after `section_code`."""
    columns = df.columns
    columns.insert(
        columns.index("section_code") + 1,
        f"coalesce(section_name, '{UNKNOWN_SECTION_NAME}') AS section_name",
    )
    names_df = F.broadcast(sections_df.selectExpr("section_code", "section_name"))
    return df.join(names_df, "section_code", "left").selectExpr(*columns)
