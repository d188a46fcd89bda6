"""The 80/3 rule: primary suppression of cells that would disclose an employer, plus complementary suppression.

Each window partition covers one area and year, so its size is bounded by the industry list, not the data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from jobtally.functions.codes import (
    AREA_KEY,
    CELL_KEY,
    GOVERNMENT_SECTORS,
    SECTOR_LEVEL,
    SUBSECTOR_LEVEL,
    TOTAL_LEVEL,
    county_area_id,
    is_government,
    local_code,
    external_code_columns,
    state_code,
)
from jobtally.functions.numbers import EPSILON, sum_or_zero
from jobtally.operators.partitioning import repartition_by_keys, sort_prefix_hash

PUBLISHED_LEVELS = (TOTAL_LEVEL, SECTOR_LEVEL)
FIRST_PUBLISHED_YEAR = 2001
SUPPRESSION_FLAG_COLUMNS = (
    "initial_suppression",
    "additional_suppression",
    "final_suppression",
)
RELEASE_KEY = ("year", "state_fips", *AREA_KEY, "ind_code")

_LEVEL_GROUP_KEY = ("year", "lvl", *AREA_KEY)


@dataclass(frozen=True)
class SuppressionRule:
    """Disclosure risk thresholds: one firm has at least ``share_pct`` percent of jobs, or firms <= ``max_firms``.

    A cell whose jobs are within ``public_tolerance`` of a figure that is already public is exempt.
    The first two thresholds may be columns, so that several rules can be evaluated in one pass.
    """

    share_pct: int | Column = 80
    max_firms: int | Column = 3
    public_tolerance: float = 1

    def is_risky(self) -> Column:
        """Return whether a cell could disclose a firm; null if the result depends on a share of zero jobs."""
        top_firm_share = when(
            F.abs("jobs") > EPSILON, try_divide("largest_firm", "jobs")
        )
        return (top_firm_share >= self.share_pct / 100 - EPSILON) | (
            col("firms") <= self.max_firms + EPSILON
        )

    def is_public(self) -> Column:
        """Return whether a cell's jobs are already public; null if there is no public figure."""
        return (
            F.abs(col("jobs") - col("public_jobs")) <= self.public_tolerance + EPSILON
        )

    def fails_exactly(
        self, firms_column: str, jobs_column: str, top_jobs_column: str
    ) -> Column:
        """Apply the risk test to integer columns, which need no floating-point tolerance."""
        is_dominated = (col(jobs_column) > 0) & (
            col(top_jobs_column) * 100 >= col(jobs_column) * self.share_pct
        )
        return (col(firms_column) <= self.max_firms) | is_dominated


STANDARD_RULE = SuppressionRule()


def publication_cells(job_cells: DataFrame, public_jobs: DataFrame) -> DataFrame:
    """Select the totals, private sectors and three government types, and join their ``public_jobs``."""
    is_published = col("lvl").isin(*PUBLISHED_LEVELS) & (
        ~is_government() | col("naics").isin(*GOVERNMENT_SECTORS)
    )
    return _join_public_jobs(job_cells.filter(is_published), public_jobs)


def build_subsector_cells(
    job_cells: DataFrame, public_jobs: DataFrame, industry_tree: DataFrame
) -> DataFrame:
    """Select the private three-digit industries, and join their ``public_jobs`` and ``sector_code``."""
    sector_lookup = industry_tree.groupBy(
        "year", col("naics3_code").alias("naics")
    ).agg(F.min("sector_code").alias("sector_code"))
    private_cells = job_cells.filter((col("lvl") == SUBSECTOR_LEVEL) & ~is_government())
    return _join_public_jobs(private_cells, public_jobs).join(
        sector_lookup, ["year", "naics"], "left"
    )


def flag_primary_suppression(
    cells: DataFrame, rule: SuppressionRule = STANDARD_RULE, *, strict: bool = True
) -> DataFrame:
    """Add ``initial_suppression``, which is true for cells that are at risk and not already public.

    With ``strict``, a missing public figure grants no exemption and the flag is never null. Otherwise,
    an indeterminate test leaves the flag null.
    """
    is_risky = rule.is_risky()
    is_public = rule.is_public()
    if strict:
        is_risky = is_risky.eqNullSafe(True)
        is_public = is_public.eqNullSafe(True)
    return cells.withColumn("initial_suppression", is_risky & ~is_public)


def flag_complementary_suppression(
    flagged_cells: DataFrame, group: Sequence[str] = _LEVEL_GROUP_KEY
) -> DataFrame:
    """Add ``additional_suppression`` for the smallest unflagged cell of each group with exactly one flagged cell.

    Otherwise the suppressed cell could be recovered by subtracting the published cells from the group total.
    Ties are broken by lowest industry code. Groups containing a null flag get no complementary suppression.
    """
    group_window = Window.partitionBy("lead", *group)
    is_primary = col("initial_suppression")
    jobs = col("jobs")
    needs_complement = (count_if(is_primary).over(group_window) == 1) & ~bool_or(
        is_primary.isNull()
    ).over(group_window)
    is_smallest = ~is_primary & (
        jobs <= F.min(when(~is_primary, jobs)).over(group_window) + EPSILON
    )
    return (
        flagged_cells.withColumn("lead", sort_prefix_hash(*group))
        .withColumn("candidate", when(needs_complement & is_smallest, col("naics")))
        .withColumn(
            "additional_suppression",
            col("naics").eqNullSafe(F.min("candidate").over(group_window)),
        )
        .drop("lead", "candidate")
    )


def mask_suppressed_cells(flagged_cells: DataFrame) -> DataFrame:
    """Add ``final_suppression`` and ``final_jobs``, and set ``largest_firm`` to null for suppressed cells.

    A value is published only where the flag is false, so a null flag also masks it.
    """
    is_suppressed = col("initial_suppression") | col("additional_suppression")
    return flagged_cells.withColumns(
        {
            "final_suppression": is_suppressed,
            "final_jobs": when(~is_suppressed, col("jobs")),
            "largest_firm": when(~is_suppressed, col("largest_firm")),
        }
    )


def suppress(
    cells: DataFrame,
    rule: SuppressionRule = STANDARD_RULE,
    group: Sequence[str] = _LEVEL_GROUP_KEY,
    *,
    strict: bool = True,
) -> DataFrame:
    """Apply primary and complementary suppression. The result still contains confidential ``jobs`` and ``firms``."""
    return mask_suppressed_cells(
        flag_complementary_suppression(
            flag_primary_suppression(cells, rule, strict=strict), group
        )
    )


def aggregate_suppressed_totals(masked_cells: DataFrame) -> DataFrame:
    """Sum suppressed jobs by area (scope ``area``) and by area type (scope ``all``). The result is confidential."""
    common_keys = ["year", "area_type", "lvl"]
    return (
        masked_cells.filter("final_suppression")
        .groupingSets([[*common_keys, "area_id"], common_keys], *common_keys, "area_id")
        .agg(
            when(grouping("area_id") == 1, "all").otherwise("area").alias("scope"),
            F.sum("jobs").alias("total_jobs"),
        )
        .select("scope", "year", *AREA_KEY, "lvl", "total_jobs")
    )


def build_public_release(
    masked_cells: DataFrame, first_year: int = FIRST_PUBLISHED_YEAR
) -> DataFrame:
    """Build the public release: masked jobs keyed by public codes, without suppression flags or firm data."""
    naics = col("naics")
    public_code = when(
        naics.isin(*GOVERNMENT_SECTORS), external_code_columns()["own_code"]
    ).otherwise(naics)
    return masked_cells.filter(col("year") >= first_year).select(
        "year",
        state_code("area_id").alias("state_fips"),
        "area_type",
        local_code("area_id").alias("area_id"),
        public_code.alias("ind_code"),
        col("final_jobs").alias("jobs"),
    )


def find_exposed_pairs(
    masked_cells: DataFrame,
    area_bridge: DataFrame,
    first_year: int = FIRST_PUBLISHED_YEAR,
) -> DataFrame:
    """Find released county cells whose jobs and firms match their region or state cell, where only one is masked.

    The published cell discloses the masked one. The result is itself confidential.
    """
    released_cells = masked_cells.filter(col("year") >= first_year).withColumn(
        "masked", isnull("final_jobs")
    )
    industry_keys = ["year", "lvl", "naics"]
    county_cells = released_cells.filter("area_type = 'county'").select(
        *industry_keys,
        col("area_id").alias("county_id"),
        struct("jobs", "firms", "masked").alias("county"),
    )
    parent_areas = area_bridge.filter("area_type IN ('region', 'state')").select(
        county_area_id().alias("county_id"), *AREA_KEY
    )
    return (
        county_cells.join(parent_areas, "county_id")
        .join(released_cells, [*industry_keys, *AREA_KEY])
        .filter(
            f"abs(county.jobs - jobs) <= {EPSILON} AND abs(county.firms - firms) <= {EPSILON}"
        )
        .filter("county.masked != masked")
        .selectExpr(
            *industry_keys,
            "county_id",
            *AREA_KEY,
            "if(masked, area_id, county_id) AS masked_area_id",
            "jobs",
        )
    )


def diff_releases(
    prior: DataFrame, current: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return the cells whose published values differ between two releases. Cells masked in both count as unchanged."""
    releases = {"prior": prior, "current": current}
    prior_cells, current_cells = (
        df.select(*RELEASE_KEY, struct("jobs").alias(name))
        for name, df in releases.items()
    )
    prior_jobs = col("prior.jobs")
    current_jobs = col("current.jobs")
    status = (
        when(isnull("prior"), "added")
        .when(isnull("current"), "removed")
        .when(prior_jobs.isNotNull() & current_jobs.isNull(), "newly_masked")
        .when(prior_jobs.isNull() & current_jobs.isNotNull(), "newly_shown")
        .when(F.abs(current_jobs - prior_jobs) > tolerance, "revised")
    )
    return (
        prior_cells.join(current_cells, list(RELEASE_KEY), "full")
        .select(
            *RELEASE_KEY,
            status.alias("status"),
            prior_jobs.alias("prior_jobs"),
            current_jobs.alias("current_jobs"),
        )
        .filter("status IS NOT NULL")
    )


def sweep_thresholds(
    cells: DataFrame, shares_pct: Sequence[int], firm_limits: Sequence[int]
) -> DataFrame:
    """Count the cells and jobs suppressed under each combination of thresholds, by year and area type."""
    threshold_columns = ("share_pct", "max_firms")
    threshold_grid = [
        struct(lit(share).alias("share_pct"), lit(limit).alias("max_firms"))
        for share, limit in product(shares_pct, firm_limits)
    ]
    # Repartition before exploding so that each cell is shuffled once rather than once per combination.
    expanded_cells = repartition_by_keys(cells, *_LEVEL_GROUP_KEY).select(
        "*", inline(array(*threshold_grid))
    )
    return (
        suppress(
            expanded_cells,
            SuppressionRule(col("share_pct"), col("max_firms")),
            (*_LEVEL_GROUP_KEY, *threshold_columns),
        )
        .groupBy(*threshold_columns, "year", "area_type")
        .agg(
            count("*").alias("cells"),
            count_if("initial_suppression").alias("initial_cells"),
            count_if("additional_suppression").alias("additional_cells"),
            sum_or_zero(when(col("final_suppression"), col("jobs"))).alias(
                "hidden_jobs"
            ),
        )
    )


def _join_public_jobs(job_cells: DataFrame, public_jobs: DataFrame) -> DataFrame:
    public_lookup = public_jobs.withColumnsRenamed(
        {"area_fips": "area_id", "annual_avg_emplvl": "public_jobs"}
    )
    return (
        job_cells.filter("area_id IS NOT NULL")
        .withColumns(external_code_columns())
        .join(public_lookup, ["year", "area_id", "own_code", "industry_code"], "left")
        .select(*CELL_KEY, "jobs", "firms", "largest_firm", "public_jobs")
    )
