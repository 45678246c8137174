"""Estimate annual revenue from tax turnover, which is available long before the annual report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.operators.frames import aggregate
from firmtrail.plans.marts import full_year_aggregate
from firmtrail.plans.tax import YEAR_KEY
from firmtrail.storage.scratch import materialize

MIN_ROWS_PER_SECTION = 20


def fit_revenue_models(
    reconciled: DataFrame, min_rows: int = MIN_ROWS_PER_SECTION
) -> DataFrame:
    """Fit least-squares regressions of log revenue on log turnover in a single aggregation.

    Return one model per sector with enough rows, plus a global model with a null `section_code`.
    """
    regression_args = "ln(ar_revenue), ln(tax_turnover_4q)"
    agg_exprs = [
        "count(*) AS n_training",
        f"regr_slope({regression_args}) AS slope",
        f"regr_intercept({regression_args}) AS intercept",
        "min(tax_turnover_4q) < max(tax_turnover_4q) AS has_spread",
    ]
    training = reconciled.filter("ar_revenue > 0 AND tax_turnover_4q > 0")
    revenue_models = training.rollup("section_code").agg(*map(F.expr, agg_exprs))
    is_usable = (
        f"has_spread AND (section_code IS NULL OR n_training >= {int(min_rows)})"
    )
    return revenue_models.filter(is_usable).drop("has_spread")


def revenue_nowcast(
    quarters: DataFrame, fundamentals: DataFrame, revenue_models: DataFrame
) -> DataFrame:
    """Predict revenue for each company-year with full-year turnover but no reported revenue.

    Use the model for the company's fourth-quarter sector, falling back to the global model.
    """
    company_years = aggregate(
        quarters,
        YEAR_KEY,
        "max_by(section_code, quarter) AS section_code",
        f"{full_year_aggregate('sum', 'turnover')} AS tax_turnover_4q",
    ).filter("tax_turnover_4q > 0")
    reported = fundamentals.filter("revenue IS NOT NULL").withColumnRenamed(
        "fiscal_year", "tax_year"
    )
    scope_expr = "coalesce(section_code, 'all') AS model_scope"
    fit_expr = f"struct({scope_expr}, n_training, slope, intercept) AS fit"
    # At most one row per listed sector, one for the unknown sector and one for the global model.
    fits = materialize(revenue_models.selectExpr("section_code", fit_expr))
    global_fit = fits.filter("section_code IS NULL").select("fit").scalar()
    return (
        company_years.join(reported, list(YEAR_KEY), "left_anti")
        .join(F.broadcast(fits), "section_code", "left")
        .withColumn("fit", F.coalesce("fit", global_fit))
        .selectExpr(
            *company_years.columns,
            "fit.model_scope",
            "fit.n_training",
            "fit.slope",
            "exp(fit.intercept + fit.slope * ln(tax_turnover_4q)) AS predicted_revenue",
        )
    )
