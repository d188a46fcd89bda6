"""Peer county clustering: k-means on each sector's share of a county's private establishments."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    col,
    collect_list,
    collect_set,
    count_distinct,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from jobtally.functions.codes import COUNTY, PRIVATE_OWNERSHIP_CODE, establishment_id
from jobtally.functions.numbers import coalesce_zero
from jobtally.operators.establishments import with_sector
from jobtally.session import run_in_parallel
from jobtally.storage.folders import materialize


def compute_industry_mix(
    reports: DataFrame, industry_tree: DataFrame, area_bridge: DataFrame
) -> DataFrame:
    """Return each county's private ``establishments`` over all years and its ``shares``, ordered by sector code."""
    sector_codes = industry_tree.agg(array_sort(collect_set("sector_code"))).first()[0]
    private_reports = with_sector(
        reports.filter(col("own_code") == PRIVATE_OWNERSHIP_CODE), industry_tree
    )
    shares = transform(
        lit(sector_codes).cast("array<string>"),
        lambda sector: coalesce_zero(try_element_at("by_sector", sector))
        / col("establishments"),
    )
    return (
        private_reports.withColumnRenamed("cnty", "county_fips")
        .groupBy(*COUNTY, "sector_code")
        .agg(count_distinct(establishment_id()).alias("units"))
        .groupBy(*COUNTY)
        .agg(
            F.sum("units").alias("establishments"),
            map_from_entries(collect_list(struct("sector_code", "units"))).alias(
                "by_sector"
            ),
        )
        .join(area_bridge.filter("area_type = 'county'"), list(COUNTY), "left_semi")
        .select(*COUNTY, "establishments", shares.alias("shares"))
    )


def cluster_counties(industry_mix: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each county a zero-based ``cluster``, using the better of two k-means initialization modes.

    The default k-means|| mode favours outliers such as tiny counties, so random initialization is also tried.
    """
    counties = materialize(industry_mix)
    distinct_shares = sorted(
        shares
        for (shares,) in counties.select("shares").distinct().take(num_clusters + 1)
    )
    if len(distinct_shares) <= num_clusters:
        position = array_position(
            lit(distinct_shares).cast("array<array<double>>"), col("shares")
        )
        clustered = counties.withColumn("cluster", (position - 1).cast("int"))
    else:
        features = counties.withColumn("features", array_to_vector("shares"))
        fit_tasks = [
            partial(
                KMeans(
                    k=num_clusters,
                    initMode=init_mode,
                    seed=0,
                    maxIter=100,
                    predictionCol="cluster",
                ).fit,
                features,
            )
            for init_mode in ("k-means||", "random")
        ]
        models = run_in_parallel(industry_mix.sparkSession, *fit_tasks)
        clustered = min(models, key=_model_sort_key).transform(features)
    return clustered.select(*COUNTY, "establishments", "cluster")


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most clusters found, then by lowest training cost."""
    return -len(model.clusterCenters()), model.summary.trainingCost
