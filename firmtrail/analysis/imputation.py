"""Impute missing company sectors with naive Bayes on name tokens, legal form and county.

Training is one count per feature and sector, and prediction is one join, so vocabulary size is not
limited. Log-likelihood ratios are summed as scaled integers to keep the results deterministic.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame

from firmtrail.functions.measures import true_fraction
from firmtrail.functions.text import case_when, comma_separated, literal
from firmtrail.operators.frames import aggregate
from firmtrail.operators.joins import lookup_join
from firmtrail.storage.scratch import materialize

# Smoothing pseudo-count per feature, distributed across sectors according to the class priors.
PRIOR_COMPANIES = 20
MIN_COMPANIES_PER_FEATURE = 2
LOG_PROB_SCALE = 1_000_000
WORD_DELIMITER_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Aggregates over the predictions: held-out accuracy of the model and of the baseline.
ACCURACY_METRICS = {
    "n_held_out": "count(actual_section_code)",
    "accuracy": true_fraction("predicted_section_code = actual_section_code"),
    "baseline_accuracy": true_fraction("baseline_section_code = actual_section_code"),
}


def impute_sectors(dimension: DataFrame) -> DataFrame:
    """Predict sectors for unlabelled ('impute') and held-out ('test') companies.

    Labelled companies whose code ends in 0 or 5 are held out; the rest form the training set.
    `baseline_section_code` is the majority-class baseline that the model should outperform.
    """
    examples = materialize(_build_examples(dimension))
    training = examples.filter("row_role = 'train'")
    to_predict = examples.filter("row_role <> 'train'")
    passthrough_cols = ["registry_code", "row_role", "actual_section_code"]
    # Safe to collect: one count per sector in the fixed sector list.
    class_counts = dict(
        sorted(training.groupBy("actual_section_code").count().collect())
    )
    if not class_counts:
        return to_predict.selectExpr(
            *passthrough_cols,
            "string(NULL) AS predicted_section_code",
            "double(NULL) AS confidence",
            "string(NULL) AS baseline_section_code",
        )

    priors = {
        label: count / sum(class_counts.values())
        for label, count in class_counts.items()
    }
    features = to_predict.selectExpr(
        *passthrough_cols, "explode_outer(features) AS feature"
    )
    score_exprs = comma_separated(
        f"{round(log(prior) * LOG_PROB_SCALE)} + coalesce(sum(evidence[{index}]), 0)"
        for index, prior in enumerate(priors.values())
    )
    scored = aggregate(
        lookup_join(
            features, _feature_log_likelihood_ratios(training, priors), ["feature"]
        ),
        passthrough_cols,
        f"array({score_exprs}) AS scores",
    )
    labels = f"array({comma_separated(map(literal, priors))})"
    softmax_denominator = f"aggregate(scores, 0D, (total, score) -> total + exp((score - best) / {LOG_PROB_SCALE}))"
    return scored.selectExpr("*", "array_max(scores) AS best").selectExpr(
        *passthrough_cols,
        f"element_at({labels}, int(array_position(scores, best))) AS predicted_section_code",
        f"1 / {softmax_denominator} AS confidence",
        f"{literal(max(class_counts, key=class_counts.get))} AS baseline_section_code",
    )


def _build_examples(dimension: DataFrame) -> DataFrame:
    # Matching 'ß' with 'SS' needs both case conversions. concat_ws stops Spark from dropping one.
    casefolded_name = "upper(concat_ws('', lower(company_name)))"
    name_tokens = (
        f"array_remove(split({casefolded_name}, {literal(WORD_DELIMITER_PATTERN)}), '')"
    )
    attributes = "array('form: ' || legal_form, 'county: ' || register_county)"
    role_expr = case_when(
        {
            "impute": "section_code IS NULL",
            "test": "right(registry_code, 1) IN ('0', '5')",
        },
        "train",
    )
    return dimension.selectExpr(
        "registry_code",
        f"{role_expr} AS row_role",
        "section_code AS actual_section_code",
        f"array_compact(array_union({name_tokens}, {attributes})) AS features",
    )


def _feature_log_likelihood_ratios(
    training: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Compute smoothed, scaled log(P(sector | feature) / P(sector)) per feature and sector."""

    def log_ratio_expr(label: str, prior: float) -> str:
        observed = f"count_if(actual_section_code = {literal(label)}) + {PRIOR_COMPANIES * prior}D"
        expected = f"(count(*) + {PRIOR_COMPANIES}) * {prior}D"
        return f"bigint(ln(({observed}) / ({expected})) * {LOG_PROB_SCALE})"

    feature_stats = aggregate(
        training.selectExpr("actual_section_code", "explode(features) AS feature"),
        ["feature"],
        "count(*) AS n_companies",
        f"array({comma_separated(log_ratio_expr(*label_prior) for label_prior in priors.items())}) AS evidence",
    )
    return feature_stats.filter(f"n_companies >= {MIN_COMPANIES_PER_FEATURE}").drop(
        "n_companies"
    )
