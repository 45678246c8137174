"""Single-pass, fixed-memory approximate aggregations using sketches that merge map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.measures import value_if
from firmtrail.functions.text import comma_separated
from firmtrail.operators.frames import aggregate, sum_exprs
from firmtrail.plans.marts import SECTOR_MEDIANS, SECTOR_YEAR
from firmtrail.plans.staging import IS_LABELLED

# Quantile rank error is at most 0.1 percent of the row count.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
DISTINCT_PRECISION = 14
PROFILE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def sector_medians(fundamentals: DataFrame) -> DataFrame:
    """Approximate the sector mart's four medians without a second pass over the data."""
    return aggregate(
        fundamentals.filter("has_elements"),
        SECTOR_YEAR,
        "count(*) AS n_reports",
        *(
            f"percentile_approx(double({value_expr}), 0.5, {QUANTILE_ACCURACY}) AS {name}"
            for name, value_expr in SECTOR_MEDIANS.items()
        ),
    )


def approx_reporting_company_counts(quarters: DataFrame) -> DataFrame:
    """Estimate distinct reporting companies and employers by year, by sector, by both and overall.

    Only the finest grain scans the input rows; coarser levels merge its sketches.
    """
    key_exprs = {
        "approx_companies": "registry_code",
        "approx_employers": value_if("registry_code", "employees > 0"),
    }
    sector_year_sketches = aggregate(
        quarters.filter("has_any_value"),
        ["tax_year", "section_code"],
        "count(*) AS n_company_quarters",
        *(
            f"hll_sketch_agg({key_expr}, {DISTINCT_PRECISION}) AS {name}"
            for name, key_expr in key_exprs.items()
        ),
    )
    merge_exprs = [
        *sum_exprs("n_company_quarters"),
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
            for name in key_exprs
        ),
    ]
    return sector_year_sketches.cube("tax_year", "section_code").agg(
        *map(F.expr, merge_exprs)
    )


def profile_elements(elements: DataFrame) -> DataFrame:
    """Profile each element code across all releases.

    Row counts and value ranges are exact; distinct report counts and quantiles are approximate.
    """
    percentiles_expr = f"array({comma_separated(map(str, PROFILE_QUANTILES.values()))})"
    profile = aggregate(
        elements.filter(IS_LABELLED),
        ["element_code"],
        "count(*) AS n_rows",
        "count_if(value < 0) AS n_negative",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"hll_sketch_estimate(hll_sketch_agg(report_id, {DISTINCT_PRECISION})) AS approx_reports",
        f"percentile_approx(double(value), {percentiles_expr}, {QUANTILE_ACCURACY}) AS quantiles",
    )
    quantile_cols = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(PROFILE_QUANTILES)
    )
    return profile.selectExpr("* EXCEPT (quantiles)", *quantile_cols)
