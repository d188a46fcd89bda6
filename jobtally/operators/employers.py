"""Employer- and establishment-level analysis of the data underlying the cells. All outputs are confidential."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    when,
)

from jobtally.functions.codes import (
    AREA_KEY,
    COUNTY,
    PRIVATE_OWNERSHIP_CODE,
    has_known_county,
)
from jobtally.functions.numbers import job_months, sum_or_zero
from jobtally.operators.cells import join_areas, drop_double_listed_rows
from jobtally.operators.components import find_connected_components
from jobtally.operators.disclosure import STANDARD_RULE, SuppressionRule
from jobtally.operators.establishments import filter_valid_reports, with_sector
from jobtally.operators.rows import union_by_name, top_n_per_key, with_group_aggregates
from jobtally.storage.folders import materialize

_AREA_SECTOR_KEY = ("year", *AREA_KEY, "sector_code")
_COUNTY_SECTOR_KEY = ("year", *COUNTY, "sector_code")


def assess_employer_risk(
    reports: DataFrame,
    tree: DataFrame,
    bridge: DataFrame,
    rule: SuppressionRule = STANDARD_RULE,
) -> DataFrame:
    """Flag private area-sector cells at risk of disclosure, counting an employer's establishments as one firm.

    An account without an EIN is treated as a separate employer.
    """
    private_reports = with_sector(
        filter_valid_reports(reports).filter(col("own_code") == PRIVATE_OWNERSHIP_CODE),
        tree,
    )
    employer_key = ("ein", "lone_account")
    establishment_totals = (
        private_reports.withColumn(
            "lone_account", when(col("ein").isNull(), col("ui_acct_num"))
        )
        .groupBy(*_COUNTY_SECTOR_KEY, *employer_key, "seasid")
        .agg(sum_or_zero(job_months()).alias("job_months"))
    )
    # Grouping sets produce each cell's employer rows and establishment rows in a single shuffle.
    grouping_sets = [[*_AREA_SECTOR_KEY, *employer_key], [*_AREA_SECTOR_KEY, "seasid"]]
    contributors = (
        join_areas(establishment_totals, bridge)
        .groupingSets(grouping_sets, *_AREA_SECTOR_KEY, *employer_key, "seasid")
        .agg(
            when(grouping("seasid") == 1, F.sum("job_months")).alias("employer_months")
        )
    )
    return (
        contributors.groupBy(*_AREA_SECTOR_KEY)
        .agg(
            count("employer_months").alias("employers"),
            count("seasid").alias("establishments"),
            F.sum("employer_months").alias("job_months"),
            F.max("employer_months").alias("top_job_months"),
        )
        .withColumn(
            "at_risk", rule.fails_exactly("employers", "job_months", "top_job_months")
        )
    )


def assess_establishment_risk(
    reports: DataFrame, tree: DataFrame, rule: SuppressionRule = STANDARD_RULE
) -> DataFrame:
    """Flag private county-sector cells at risk of disclosure, given one current report per establishment and quarter."""
    private_reports = reports.filter(
        (col("own_code") == PRIVATE_OWNERSHIP_CODE) & has_known_county()
    )
    return (
        with_sector(private_reports, tree)
        .withColumnRenamed("cnty", "county_fips")
        .groupBy(*_COUNTY_SECTOR_KEY, "seasid")
        .agg(sum_or_zero(job_months()).alias("job_months"))
        .groupBy(*_COUNTY_SECTOR_KEY)
        .agg(
            count("*").alias("establishments"),
            F.sum("job_months").alias("job_months"),
            F.max("job_months").alias("top_job_months"),
        )
        .withColumn(
            "at_risk",
            rule.fails_exactly("establishments", "job_months", "top_job_months"),
        )
    )


def get_top_n_per_cell(listing: DataFrame, bridge: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` listing rows by employment for each year, area and sector.

    An area's top rows are a subset of its counties' top rows, so only those are joined to the areas.
    """
    id_columns = ("seasid", "naics6_code", "lglname")
    order_by = [desc("avg_emp_annual"), *[asc_nulls_last(name) for name in id_columns]]
    candidates = drop_double_listed_rows(listing).filter("avg_emp_annual IS NOT NULL")
    county_top_n = top_n_per_key(
        candidates, _COUNTY_SECTOR_KEY, order_by, n, "county_rank"
    )
    area_top_n = top_n_per_key(
        join_areas(county_top_n, bridge), _AREA_SECTOR_KEY, order_by, n, "size_rank"
    )
    return area_top_n.select(
        *_AREA_SECTOR_KEY, "size_rank", *id_columns, "avg_emp_annual"
    )


def group_linked_accounts(reports: DataFrame) -> DataFrame:
    """Group accounts linked transitively by shared EINs, and count the accounts and EINs in each group."""
    account_eins = materialize(reports.select("ui_acct_num", "ein").distinct())
    anchored_accounts = materialize(_add_anchor_accounts(account_eins))
    # Count each EIN only at its anchor (minimum) account so that it is counted once per group.
    members = (
        union_by_name(account_eins.filter("ein IS NULL"), anchored_accounts)
        .groupBy("ui_acct_num")
        .agg(count_if(col("anchor") == col("ui_acct_num")).alias("numbers"))
        .join(_find_group_roots(anchored_accounts), "ui_acct_num", "left")
        .selectExpr(
            "ui_acct_num",
            "coalesce(root, ui_acct_num) AS group_id",
            "numbers",
            "1 AS one",
        )
    )
    size_aggregates = {
        "accounts": (F.sum, "one"),
        "employer_numbers": (F.sum, "numbers"),
    }
    members_with_sizes = with_group_aggregates(
        materialize(members), "group_id", "ui_acct_num", **size_aggregates
    )
    return members_with_sizes.select("ui_acct_num", "group_id", *size_aggregates)


def replace_employer_with_group_id(reports: DataFrame) -> DataFrame:
    """Replace each report's EIN with the ID of its account's group."""
    roots = _find_group_roots(
        _add_anchor_accounts(
            materialize(reports.select("ui_acct_num", "ein").distinct())
        )
    )
    return (
        reports.join(roots, "ui_acct_num", "left")
        .withColumn("ein", coalesce("root", "ui_acct_num"))
        .drop("root")
    )


def _add_anchor_accounts(account_eins: DataFrame) -> DataFrame:
    """Link each account to the minimum account number for each of its EINs, avoiding all-pairs edges."""
    return with_group_aggregates(
        account_eins, "ein", "ui_acct_num", anchor=(F.min, "ui_acct_num")
    )


def _find_group_roots(edges: DataFrame) -> DataFrame:
    return find_connected_components(
        edges.select("ui_acct_num", "anchor")
    ).withColumnRenamed("node", "ui_acct_num")
