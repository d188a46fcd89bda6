"""Validate sketches against exact results, and models against holdout data and invariants."""

import math
from itertools import islice, product

import numpy as np
import pytest

from jobtally.models import clusters, imputation, names
from jobtally.operators import regional, sketches
from jobtally.plans import models
from jobtally.sources.inputs import Inputs
from jobtally.storage.manifest import Manifest
from tests.building import make_df, make_industry, make_report, values, write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.running import run_jobs

VALID_REPORT_FILTER = "quarter BETWEEN 1 AND 4 AND cnty <> '900'"
SECTOR_JOIN_SQL = "(SELECT year, naics6_code AS naics, sector_code FROM industry_tree) USING (year, naics)"


@pytest.fixture(scope="module")
def results(spark, tables):
    sketch_jobs = [
        "approx_employer_counts",
        "approx_wage_quantiles",
        "approx_dominant_employers",
    ]
    model_jobs = [
        "employment_imputation",
        "sector_from_name",
        "county_industry_clusters",
    ]
    return run_jobs(
        spark, tables, ["base_industry_assignment", *model_jobs, *sketch_jobs]
    )


def to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def test_approx_employer_counts_are_within_tolerance(results, tables):
    query = f"""SELECT sector_code, state_fips, year, count(DISTINCT ein) FROM payroll_quarters JOIN {SECTOR_JOIN_SQL}
                WHERE {VALID_REPORT_FILTER} AND ein IS NOT NULL GROUP BY sector_code, CUBE (state_fips, year)"""
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2)
        for row in to_tuples(run_sql(query, tables))
    }
    assert {
        row[:3]: row[3] for row in to_tuples(results["approx_employer_counts"].result())
    } == expected


def test_wage_quantile_rank_error_is_within_one_percent(results, tables):
    query = f"""SELECT state_fips, year, sector_code, list_sort(list(total_wages / ((m1emp + m2emp + m3emp) / 3)))
                FROM payroll_quarters JOIN {SECTOR_JOIN_SQL}
                WHERE {VALID_REPORT_FILTER} AND total_wages > 0 AND m1emp + m2emp + m3emp > 0 GROUP BY ALL"""
    sorted_wages = {row[:3]: row[3] for row in to_tuples(run_sql(query, tables))}
    actual = {
        row[:3]: row[3:] for row in to_tuples(results["approx_wage_quantiles"].result())
    }
    assert actual.keys() == sorted_wages.keys()
    for key, (size, *estimates) in actual.items():
        assert size == len(sorted_wages[key])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            low = max(math.floor((quantile - 0.01) * size), 1)
            high = min(math.ceil((quantile + 0.01) * size) + 1, size)
            assert sorted_wages[key][low - 1] <= estimate <= sorted_wages[key][high - 1]


def test_finds_dominant_employers(results, tables):
    query = """SELECT state_fips, year, ein, count(*), sum(count(*)) OVER (PARTITION BY state_fips, year)::BIGINT
               FROM payroll_quarters WHERE ein IS NOT NULL GROUP BY state_fips, year, ein"""
    counts = {row[:3]: row[3:] for row in to_tuples(run_sql(query, tables))}
    actual = {
        row[:3]: row[3:]
        for row in to_tuples(results["approx_dominant_employers"].result())
    }
    assert actual.keys() >= {
        key
        for key, (report_count, total) in counts.items()
        if report_count >= total / 100
    }
    for key, (estimate, total) in actual.items():
        assert total == counts[key][1]
        assert counts[key][0] >= total / 200 >= abs(estimate - counts[key][0])


def test_finds_dominant_employers_in_long_tailed_data(spark):
    ein = "CASE WHEN id % 3 = 0 THEN 'chain' WHEN id % 99 = 1 THEN 'just' WHEN id % 201 = 2 THEN 'under' END"
    reports = spark.range(0, 300_000, 1, 16).selectExpr(
        "'1' AS state_fips", "1 AS year", f"nvl({ein}, string(id)) ein"
    )
    actual = dict(values(sketches.find_dominant_employers(reports), "ein", "reports"))
    assert actual == {
        "chain": pytest.approx(100_000, abs=1500),
        "just": pytest.approx(3031, abs=1500),
    }


def test_imputation_covers_missing_and_holdout_reports(results, tables, sample):
    query = f"""SELECT DISTINCT report_id, if(m1emp + m2emp + m3emp IS NULL, 'missing', 'holdout') AS kind,
                        (m1emp + m2emp + m3emp) / 3 AS actual
                 FROM payroll_quarters WHERE {VALID_REPORT_FILTER} AND (actual IS NULL OR year >= 2024)"""
    result = results["employment_imputation"].result()
    assert_same_rows(result.drop_columns("predicted"), run_sql(query, tables))
    pdf = result.to_pandas()
    assert np.isfinite(pdf["predicted"]).all() and (pdf["predicted"] >= 0).all()
    if tables == sample:
        assert (pdf["predicted"] - pdf["actual"]).abs().sum() <= 0.15 * pdf[
            "actual"
        ].sum()


def test_holdout_error_is_saved_to_manifest(spark, messy, tmp_path):
    pdf = models.employment_imputation(spark, messy, str(tmp_path)).toPandas()
    error = (pdf["predicted"] - pdf["actual"]).abs().sum() / pdf["actual"].sum()
    assert Manifest(spark, f"{tmp_path}/imputation_quality").read() == {
        "holdout_error": pytest.approx(error)
    }


def test_imputation_does_not_leak_holdout_employment(spark, messy):
    reports = Inputs(spark, messy)["payroll_quarters"]
    perturbed = reports.withColumn(
        "m1emp", reports["m1emp"] + (reports["year"] >= 2024).cast("int") * 500
    )
    assert_same_rows(
        *[
            imputation.impute_employment(df, 2024).drop("actual")
            for df in (reports, perturbed)
        ]
    )


def test_imputation_handles_gap_between_training_and_holdout_years(spark):
    # Wages double with each reported year while jobs stay at 10; the two years before the holdout are missing.
    wages_by_year = {2019: 1_000, 2020: 2_000, 2021: 4_000, 2024: 8_000}
    rows = [
        make_report(10, run=str(unit), year=y, total_wages=wages)
        for unit in range(300)
        for y, wages in wages_by_year.items()
    ]
    estimates = imputation.impute_employment(
        make_df(spark, "payroll_quarters", rows), 2024
    )
    assert imputation.holdout_error(estimates) < 0.05


def test_imputation_predicts_zero_without_training_data(spark):
    reports = make_df(
        spark,
        "payroll_quarters",
        [make_report(None, total_wages=None), make_report(5, year=2024)],
    )
    assert values(imputation.impute_employment(reports, 2024), "predicted") == [
        (0,),
        (0,),
    ]


def test_predicts_sectors_for_unlabelled_and_holdout_accounts(results, tables, sample):
    accounts_sql = f"""
        SELECT ui_acct_num, CASE WHEN sector_code IS NULL THEN 'unlabelled'
                                 WHEN ui_acct_num[-1] IN ('0', '1') THEN 'holdout' END AS kind,
               sector_code AS actual_sector
        FROM payroll_quarters LEFT JOIN {SECTOR_JOIN_SQL}
        QUALIFY row_number() OVER (PARTITION BY ui_acct_num ORDER BY received_at DESC, report_id DESC) = 1"""
    result = results["sector_from_name"].result()
    assert_same_rows(
        result.drop_columns("predicted_sector"),
        run_sql(f"FROM ({accounts_sql}) WHERE kind NOTNULL", tables),
    )
    training = run_sql(f"FROM ({accounts_sql}) WHERE kind IS NULL", tables).to_pandas()
    predictions = result.to_pandas()
    assert set(predictions["predicted_sector"]) <= set(training["actual_sector"])
    if tables == sample and len(training) >= 500:
        holdout = predictions[predictions["kind"] == "holdout"]
        assert (holdout["predicted_sector"] == holdout["actual_sector"]).mean() >= 0.6


@pytest.mark.parametrize(
    ("others", "suggestion"), [([], None), ([make_report(ui_acct_num="7")], "11")]
)
def test_predicts_sector_for_unnamed_account_if_training_data_exists(
    spark, others, suggestion
):
    reports = make_df(spark, "payroll_quarters", [make_report(naics=None), *others])
    predictions = names.predict_sectors(
        reports, make_df(spark, "industry_tree", [make_industry("111110")])
    )
    assert values(predictions, "kind", "predicted_sector") == [
        ("unlabelled", suggestion)
    ]


def test_rare_token_in_large_vocabulary_determines_sector(spark, tmp_path):
    common_tokens = " ".join(
        map("".join, islice(product("abcdefghijklmnopqrst", repeat=4), 100_500))
    )
    reports = [
        *[
            make_report(ui_acct_num=account, lglnm=common_tokens)
            for account in ("2", "3")
        ],
        *[
            make_report(ui_acct_num=account, lglnm="Zymurgy", naics="211110")
            for account in ("4", "10")
        ],
    ]
    data_dir = write_tables(
        tmp_path,
        payroll_quarters=reports,
        industry_tree=[make_industry("111110"), make_industry("211110")],
    )
    assert values(models.sector_from_name(spark, data_dir, data_dir)) == [
        ("10", "holdout", "21", "21")
    ]
    assert Manifest(spark, f"{data_dir}/suggestion_quality").read() == {
        "holdout_accuracy": 1
    }


def test_counties_are_assigned_to_nearest_centroid(results, tables):
    query = f"""SELECT state_fips, cnty AS county_fips, sector_code, count(DISTINCT concat(ui_acct_num, run)) AS n
                FROM payroll_quarters JOIN {SECTOR_JOIN_SQL}
                WHERE own_code = '5' AND state_fips || cnty IN (
                    SELECT state_fips || county_fips FROM area_bridge WHERE area_type = 'county')
                GROUP BY ALL"""
    county_key = ["state_fips", "county_fips"]
    counts = (
        run_sql(query, tables)
        .to_pandas()
        .pivot(index=county_key, columns="sector_code", values="n")
        .fillna(0)
    )
    actual = (
        results["county_industry_clusters"]
        .result()
        .to_pandas()
        .set_index(county_key)
        .sort_index()
    )
    assert actual["establishments"].to_dict() == counts.sum(axis=1).to_dict()

    shares = counts.div(counts.sum(axis=1), axis=0).sort_index().to_numpy()
    labels = actual["cluster"].to_numpy()
    assert set(labels) == set(range(min(4, len(np.unique(shares, axis=0)))))
    distances = np.array(
        [
            ((shares - shares[labels == c].mean(0)) ** 2).sum(1)
            for c in sorted(set(labels))
        ]
    )
    assigned_distances = distances[labels, np.arange(len(labels))]
    assert (assigned_distances <= distances.min(0) + 1e-12).mean() >= 0.95
    assert assigned_distances.sum() <= 0.8 * ((shares - shares.mean(0)) ** 2).sum()


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark):
    rows = [
        ("1", county, 2, shares)
        for county, shares in zip("abc", ([1.0, 0.0], [0.5, 0.5], [1.0, 0.0]))
    ]
    shares_df = make_df(
        spark,
        "state_fips string, county_fips string, establishments long, shares array<double>",
        rows,
    )
    assert values(clusters.cluster_counties(shares_df), "county_fips", "cluster") == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
    ]


def test_base_assignment_preserves_area_totals(results):
    pdf = results["base_industry_assignment"].result().to_pandas()
    by_area = pdf.groupby(["year", "area_type", "area_id"])
    for measure in ("jobs", "inc"):
        assert np.allclose(by_area[f"assigned_{measure}"].sum(), by_area[measure].sum())
        assert np.allclose(
            pdf[f"direct_{measure}"] + pdf[f"local_{measure}"], pdf[measure]
        )
    assert (pdf[["direct_jobs", "local_jobs", "supported_jobs"]] >= 0).all(axis=None)
    assert (
        pdf[by_area["is_base"].transform("any") & ~pdf["is_base"]]["assigned_jobs"] == 0
    ).all()


def test_single_base_industry_is_allocated_all_jobs_and_income(spark):
    cells = [
        ("county", "1", "21", 40),
        ("county", "1", "44", 60),
        ("state", "0", "21", 100),
        ("state", "0", "44", 900),
    ]
    jobs = make_df(
        spark, "area_type string, area_id string, naics string, jobs double", cells
    )
    assigned = regional.allocate_to_economic_base(
        jobs.selectExpr("*", "2020 AS year", "2 AS lvl", "jobs * 10 AS inc")
    )
    county_rows = values(
        assigned.where("area_id = '1'"),
        "naics",
        "direct_jobs",
        "supported_jobs",
        "assigned_inc",
    )
    assert county_rows == [("21", 30, 70, 1000), ("44", 0, 0, 0)]
