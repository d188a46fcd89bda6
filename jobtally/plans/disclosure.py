"""Jobs that apply disclosure control, audit the suppression and publish releases."""

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.codes import AREA_KEY, CELL_KEY, SUBSECTOR_LEVEL
from jobtally.operators import bounds, disclosure, employers, margins, protection
from jobtally.plans import stages
from jobtally.plans.cycle import ESTIMATE_YEAR
from jobtally.plans.deliverables import (
    Masking,
    get_confidential_folder,
    get_jobs_release_store,
    publish_jobs,
)
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import resolve_output_folder
from jobtally.storage.releases import Release


def publication_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, sector and government cells to publish, with any value that is already public."""
    return stages.publication_cells(Inputs(spark, data_dir))


def suppression_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress cells under the 80/3 rule. A sensitive cell without a published value is masked with a null flag."""
    masked_cells = disclosure.suppress(publication_cells(spark, data_dir), strict=False)
    return masked_cells.select(
        *CELL_KEY, *disclosure.SUPPRESSION_FLAG_COLUMNS, "final_jobs", "largest_firm"
    )


def suppression_strict(
    spark: SparkSession, data_dir: str, *, share_pct: int = 80, max_firms: int = 3
) -> DataFrame:
    """Apply the 80/3 rule with non-null flags and complementary suppression wherever a group has one masked cell."""
    masked_cells = disclosure.suppress(
        publication_cells(spark, data_dir),
        disclosure.SuppressionRule(share_pct, max_firms),
    )
    return masked_cells.select(
        *CELL_KEY, *disclosure.SUPPRESSION_FLAG_COLUMNS, "final_jobs"
    )


def subsector_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress private three-digit industries so that none can be derived by subtraction from its sector total."""
    inputs = Inputs(spark, data_dir)
    jobs = stages.total_jobs(inputs, [SUBSECTOR_LEVEL])
    cells = disclosure.build_subsector_cells(
        jobs, inputs["public_annual"], inputs["industry_tree"]
    )
    return disclosure.suppress(cells, group=("year", *AREA_KEY, "sector_code")).select(
        "year",
        *AREA_KEY,
        "naics",
        "sector_code",
        "initial_suppression",
        "additional_suppression",
        "final_jobs",
    )


def suppressed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the jobs masked by ``suppression_flags`` per area, with subtotals per area type."""
    return disclosure.aggregate_suppressed_totals(
        disclosure.suppress(publication_cells(spark, data_dir), strict=False)
    )


def suppression_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppressed cells and jobs at dominance thresholds of 70, 80 or 90 percent and 2, 3 or 5 firms."""
    return disclosure.sweep_thresholds(
        publication_cells(spark, data_dir), (70, 80, 90), (2, 3, 5)
    )


def publish_jobs_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintage: str = str(ESTIMATE_YEAR),
    version: str = "v1",
    strict: bool = False,
    closure: bool = False,
) -> DataFrame:
    """Publish the masked estimates as the latest release of ``jobs_estimates`` and read it back.

    An existing release is never overwritten. Masked values exposed by an enclosing area are written to the
    confidential ``exposed_pairs`` report, with a warning. ``closure`` suppresses more cells until none is
    exposed, and ``strict`` starts from the ``suppression_strict`` rules.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    _publish(
        Inputs(spark, data_dir),
        out_dir,
        Release(vintage, version),
        Masking(strict, closure),
    )
    return get_jobs_release_store(spark, out_dir).read()


def published_release_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintage: str = str(ESTIMATE_YEAR),
    version: str = "v1",
    prior_vintage: str = str(ESTIMATE_YEAR - 1),
    prior_version: str = "v1",
) -> DataFrame:
    """Return the cells added, removed, revised, newly masked or newly unmasked between two published releases.

    Only the two releases are read. If the store is empty, both are published first, with the prior release
    built from the data available as of the middle of the year after its vintage.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    release_store = get_jobs_release_store(spark, out_dir)
    prior = Release(prior_vintage, prior_version)
    current = Release(vintage, version)
    if not release_store.releases():
        inputs = Inputs(spark, data_dir)
        _publish(
            stages.get_prior_year_inputs(inputs, int(prior_vintage) + 1),
            out_dir,
            prior,
            Masking(),
        )
        _publish(inputs, out_dir, current, Masking())
    return disclosure.diff_releases(
        release_store.read(prior), release_store.read(current)
    )


def suppressed_cell_bounds(
    spark: SparkSession, data_dir: str, *, closure: bool = False
) -> DataFrame:
    """Compute the tightest bounds on each suppressed cell that can be derived from all totals in the release."""
    inputs = Inputs(spark, data_dir)
    release_cells = stages.publication_cells(inputs).filter(
        f"year >= {disclosure.FIRST_PUBLISHED_YEAR}"
    )
    return bounds.compute_cell_bounds(
        Masking(closure=closure).apply(release_cells, inputs["area_bridge"]),
        inputs["area_bridge"],
    )


def recoverable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cells masked by ``suppression_strict`` iterative subtraction can recover, and in which pass."""
    inputs = Inputs(spark, data_dir)
    return margins.find_recoverable_cells(
        disclosure.suppress(stages.publication_cells(inputs)), inputs["area_bridge"]
    )


def suppression_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``suppression_strict`` until no masked value can be derived from a single industry or area total."""
    inputs = Inputs(spark, data_dir)
    return margins.closure(
        disclosure.suppress(stages.publication_cells(inputs)), inputs["area_bridge"]
    )


def minimal_suppression(
    spark: SparkSession, data_dir: str, *, margin: float = 0.1
) -> DataFrame:
    """Keep suppressed jobs low while ensuring no combination of totals bounds a sensitive cell within ``margin``."""
    inputs = Inputs(spark, data_dir)
    return protection.protect_cells(
        stages.publication_cells(inputs), inputs["area_bridge"], margin=margin
    )


def employer_disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 80/3 test per employer to find cells that pass only because a firm has multiple establishments."""
    inputs = Inputs(spark, data_dir)
    return employers.assess_employer_risk(
        inputs["payroll_quarters"], inputs["industry_tree"], inputs["area_bridge"]
    )


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared EINs so that each group can be treated as one firm."""
    return employers.group_linked_accounts(Inputs(spark, data_dir)["payroll_quarters"])


def group_disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 80/3 test treating each of the ``employer_groups`` as one firm, regardless of its EINs."""
    inputs = Inputs(spark, data_dir)
    reports_with_group_id = employers.replace_employer_with_group_id(
        inputs["payroll_quarters"]
    )
    return employers.assess_employer_risk(
        reports_with_group_id, inputs["industry_tree"], inputs["area_bridge"]
    )


def largest_establishments(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top ``count`` establishments per area and sector, for reviewing suppression and sudden changes."""
    inputs = Inputs(spark, data_dir)
    return employers.get_top_n_per_cell(
        stages.build_listing(inputs), inputs["area_bridge"], count
    )


def _publish(inputs: Inputs, out_dir: str, release: Release, masking: Masking) -> None:
    release_store = get_jobs_release_store(inputs.spark, out_dir)
    area_bridge = inputs["area_bridge"]
    release_store.check_publishable(release)
    masked_cells = masking.apply(stages.publication_cells(inputs), area_bridge)
    publish_jobs(
        release_store,
        masked_cells,
        release,
        area_bridge,
        get_confidential_folder(out_dir, release),
    )
