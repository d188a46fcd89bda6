"""Restate employment and wages under the latest NAICS edition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_distinct, coalesce, col

from jobtally.functions.numbers import exact_job_sum, coalesce_zero, sum_or_zero


def build_concordance(tree: DataFrame) -> DataFrame:
    """Return the ``share`` of each year's code that maps to each ``final_code`` in the tree's latest year.

    A code is split evenly among its successors, year by year; a code without successors maps to itself.
    Only years with a code change need an iteration, so there is one join per new edition.
    """
    successors = array_distinct(array_compact("next_codes"))
    code_changes = (
        tree.filter(col("year") < tree.agg(F.max("year")).first()[0])
        .select(
            col("year").alias("step"),
            col("naics6_code").alias("old_code"),
            successors.alias("heirs"),
        )
        .filter("size(heirs) > 0 AND heirs != array(old_code)")
    )
    source_key = ("year", "naics6_code")
    shares = tree.selectExpr(
        *source_key, "naics6_code AS final_code", "1D AS share"
    ).repartition(*source_key)
    for (change_year,) in sorted(code_changes.select("step").distinct().collect()):
        join_condition = (col("final_code") == col("old_code")) & (
            col("year") <= change_year
        )
        shares = (
            shares.join(
                code_changes.filter(col("step") == change_year), join_condition, "left"
            )
            .withColumn("heirs", coalesce("heirs", array("final_code")))
            .selectExpr(
                *source_key,
                "explode(heirs) AS final_code",
                "share / size(heirs) AS share"
            )
            .groupBy(*source_key, "final_code")
            .agg(F.sum("share").alias("share"))
        )
    return shares


def restate_to_latest_codes(listing: DataFrame, tree: DataFrame) -> DataFrame:
    """Aggregate jobs and wages by year and state under the latest industry codes, preserving totals."""
    amounts = listing.groupBy("year", "state_fips", "naics6_code").agg(
        coalesce_zero(exact_job_sum("avg_emp_annual")).alias("employment"),
        sum_or_zero("tot_wages_annual").alias("wages"),
    )
    return (
        amounts.join(build_concordance(tree), ["year", "naics6_code"])
        .groupBy("year", "state_fips", col("final_code").alias("naics6_code"))
        .agg(
            *[
                F.sum(col(name) * col("share")).alias(name)
                for name in ("employment", "wages")
            ]
        )
    )
