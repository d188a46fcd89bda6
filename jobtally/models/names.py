"""Naive Bayes classifier that predicts a sector from the words in a business's names.

The model is a table of per-sector word counts from the training set, and is applied with a join.
"""

import math
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode_outer,
    lit,
    ln,
    lower,
    regexp_extract_all,
    right,
    struct,
    try_divide,
    when,
)

from jobtally.functions.numbers import sum_or_zero
from jobtally.operators.establishments import FILING_ORDER_COLUMNS, with_sector
from jobtally.operators.partitioning import left_join_skewed
from jobtally.operators.rows import deduplicate_by_max
from jobtally.storage.folders import materialize

# Labelled accounts whose number ends in one of these digits are held out of training to measure accuracy.
HOLDOUT_SUFFIXES = ("0", "1")

_ACCOUNT_COLUMNS = ("ui_acct_num", "kind", "actual_sector")
_SMOOTHING = 0.1


def build_account_examples(reports: DataFrame, industry_tree: DataFrame) -> DataFrame:
    """Return each account's ``words`` and sector from its latest report, with its dataset split as ``kind``."""
    latest_reports = with_sector(
        deduplicate_by_max(reports, ["ui_acct_num"], FILING_ORDER_COLUMNS),
        industry_tree,
        "left",
    )
    split = (
        when(col("sector_code").isNull(), "unlabelled")
        .when(right("ui_acct_num", lit(1)).isin(*HOLDOUT_SUFFIXES), "holdout")
        .otherwise("training")
    )
    words = regexp_extract_all(
        lower(concat_ws(" ", "lglnm", "trdnm")), lit(r"\p{L}+"), 0
    )
    return latest_reports.select(
        "ui_acct_num",
        split.alias("kind"),
        col("sector_code").alias("actual_sector"),
        words.alias("words"),
    )


def predict_sectors(reports: DataFrame, industry_tree: DataFrame) -> DataFrame:
    """Predict a sector for every unlabelled and holdout account; null only if the training set is empty."""
    accounts = materialize(build_account_examples(reports, industry_tree))
    class_counts = dict(
        accounts.filter("kind = 'training'").groupBy("actual_sector").count().collect()
    )
    if not class_counts:
        return accounts.select(
            *_ACCOUNT_COLUMNS, lit(None).cast("string").alias("predicted_sector")
        )

    tokens = accounts.select(
        *_ACCOUNT_COLUMNS, explode_outer(array_distinct("words")).alias("word")
    )
    count_columns = {
        sector: f"uses_{index}" for index, sector in enumerate(class_counts)
    }
    count_exprs = [
        count_if(col("actual_sector") == sector).alias(name)
        for sector, name in count_columns.items()
    ]
    word_counts = materialize(
        tokens.filter("kind = 'training' AND word IS NOT NULL")
        .groupBy("word")
        .agg(*count_exprs)
    )
    totals = word_counts.agg(
        count("*").alias("words"),
        *[sum_or_zero(name).alias(name) for name in count_columns.values()],
    )
    totals = totals.first()

    def score_sector(sector: str, count_column: str) -> Column:
        likelihood = try_divide(
            col(count_column) + _SMOOTHING,
            lit(totals[count_column] + _SMOOTHING * totals.words),
        )
        log_score = F.round(
            math.log(class_counts[sector]) + sum_or_zero(ln(likelihood)), 9
        )
        return struct(log_score.alias("evidence"), lit(sector).alias("sector"))

    best_score = array_max(array(*starmap(score_sector, count_columns.items())))
    tokens_to_score = left_join_skewed(
        tokens.filter("kind != 'training'"), word_counts, ["word"]
    )
    return tokens_to_score.groupBy(*_ACCOUNT_COLUMNS).agg(
        best_score["sector"].alias("predicted_sector")
    )


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of holdout accounts whose sector was predicted correctly."""
    is_correct = (col("predicted_sector") == col("actual_sector")).cast("double")
    return predictions.filter("kind = 'holdout'").agg(avg(is_correct)).first()[0]
