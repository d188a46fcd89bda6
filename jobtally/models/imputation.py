"""Employment imputation from a report's wages and its establishment's history.

Each report is compared with a baseline (the ``anchor`` column): the same establishment in the nearest year with
known jobs, falling back to the industry average and then the overall average. The estimate is

    baseline jobs * exp(drift) * (wages / baseline wages) ** elasticity

where drift and elasticity are fitted per baseline type, by predicting every training year from the preceding
years. They are shrunk towards 0 and 1 respectively, more strongly for small samples. A report without wages gets
the baseline's jobs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    greatest,
    lit,
    ln,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    struct,
    transform,
    try_divide,
    when,
)

from jobtally.functions.numbers import job_months, coalesce_zero
from jobtally.operators.establishments import filter_valid_reports
from jobtally.operators.partitioning import left_join_skewed, sort_prefix_hash
from jobtally.storage.folders import materialize

_ESTABLISHMENT_KEY = ["state_fips", "seasid"]
# Strength of the prior that jobs are proportional to wages, as an equivalent sample size and variance.
_PRIOR_EXAMPLES, _PRIOR_VARIANCE = 30, 0.1


def impute_employment(reports: DataFrame, holdout_start_year: int) -> DataFrame:
    """Predict jobs for reports with a missing month (``missing``) and, for validation, recent ones (``holdout``).

    Data from ``holdout_start_year`` onwards is excluded from training.
    """
    examples = materialize(
        filter_valid_reports(reports)
        .select(
            "report_id",
            *_ESTABLISHMENT_KEY,
            "year",
            "naics",
            when(col("total_wages") > 0, col("total_wages")).alias("wages"),
            (job_months() / 3).alias("actual"),
        )
        .distinct()
    )
    year, actual = col("year"), col("actual")
    training = examples.filter(actual.isNotNull() & (year < holdout_start_year))
    split = (
        when(actual.isNull(), "missing")
        .when(year >= holdout_start_year, "holdout")
        .otherwise("calibration")
    )
    with_baselines = materialize(
        _join_baselines(examples.withColumn("kind", split), training)
    )
    log_growth = _fit_growth_model(with_baselines.filter("kind = 'calibration'"))
    predicted = greatest(col("anchor_jobs") * exp(coalesce_zero(log_growth)), lit(0.0))
    return with_baselines.filter("kind != 'calibration'").select(
        "report_id", "kind", actual, predicted.alias("predicted")
    )


def holdout_error(predictions: DataFrame) -> float | None:
    """Return the holdout set's total absolute error as a fraction of its actual jobs (WAPE)."""
    wape = expr("try_divide(sum(abs(predicted - actual)), sum(actual))")
    return predictions.filter("kind = 'holdout'").agg(wape).first()[0]


def _aggregate_baseline(basis: str) -> Column:
    """Aggregate training reports into a baseline. Wages per job excludes null wages, which would bias it down."""
    wages_per_job = try_divide(
        F.sum("wages"), F.sum(when(col("wages").isNotNull(), col("actual")))
    )
    avg_jobs = avg("actual")
    return struct(
        lit(basis).alias("basis"),
        avg_jobs.alias("jobs"),
        (avg_jobs * wages_per_job).alias("wages"),
    )


def _join_baselines(examples: DataFrame, training: DataFrame) -> DataFrame:
    histories = (
        training.groupBy(*_ESTABLISHMENT_KEY, "year")
        .agg(_aggregate_baseline("own").alias("anchor"))
        .groupBy(sort_prefix_hash(*_ESTABLISHMENT_KEY), *_ESTABLISHMENT_KEY)
        .agg(collect_list(struct("year", "anchor")).alias("history"))
    )
    industry_baselines = training.groupBy("naics").agg(
        _aggregate_baseline("industry").alias("industry_anchor")
    )
    eligible_history = F.filter(
        "history",
        lambda entry: (col("kind") != "calibration") | (entry["year"] < col("year")),
    )
    by_year_distance = transform(
        eligible_history,
        lambda entry: struct(
            F.abs(entry["year"] - col("year")), entry["anchor"].alias("anchor")
        ),
    )
    overall_baseline = training.agg(_aggregate_baseline("overall")).scalar()
    return (
        left_join_skewed(
            left_join_skewed(examples, histories, _ESTABLISHMENT_KEY),
            industry_baselines,
            ["naics"],
        )
        .withColumn(
            "anchor",
            coalesce(
                array_min(by_year_distance)["anchor"],
                "industry_anchor",
                overall_baseline,
            ),
        )
        .selectExpr(
            "report_id",
            "kind",
            "actual",
            "anchor.basis",
            "anchor.jobs AS anchor_jobs",
            "ln(try_divide(wages, anchor.wages)) AS wage_growth",
        )
    )


def _fit_growth_model(calibration: DataFrame) -> Column:
    """Fit log job growth as an expression of ``wage_growth``; the two are equal for a basis with no examples."""
    x = col("wage_growth")
    y = ln(try_divide("actual", "anchor_jobs"))
    aggregates = [
        agg_fn(y, x)
        for agg_fn in (regr_count, regr_avgx, regr_avgy, regr_sxx, regr_sxy)
    ]
    regression_stats = (
        calibration.filter(x.isNotNull() & y.isNotNull())
        .groupBy("basis")
        .agg(*aggregates)
    )
    log_growth = x
    prior_weight = _PRIOR_EXAMPLES * _PRIOR_VARIANCE
    for basis, num_examples, mean_x, mean_y, sxx, sxy in regression_stats.collect():
        elasticity = min(max((sxy + prior_weight) / (sxx + prior_weight), 0.0), 1.0)
        drift = (
            (mean_y - elasticity * mean_x)
            * num_examples
            / (num_examples + _PRIOR_EXAMPLES)
        )
        log_growth = when(col("basis") == basis, drift + elasticity * x).otherwise(
            log_growth
        )
    return log_growth
