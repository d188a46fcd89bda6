"""Unit tests for time series, farm and demographic operators, and checks of the exported files."""

import csv
from datetime import date
from pathlib import Path

import pytest

from jobtally.operators import demographics, farm, reshape, series
from jobtally.plans import demographics as demographic_jobs
from jobtally.plans import farm as farm_jobs
from jobtally.plans import forecast
from jobtally.plans.deliverables import get_forecast_release_store
from jobtally.sources.csv_files import export_by_date, get_latest_export_path
from tests.building import make_df, values


def read_export_rows(spark, out_dir, name, partition="") -> list[list[str]]:
    """Return the header and records of the latest export, reading its files in name order."""
    rows = []
    for path in sorted(
        Path(get_latest_export_path(spark, str(out_dir), name), partition).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert rows[:1] in ([], [header])
        rows = (rows or [header]) + records
    return rows


def test_interpolates_short_gaps_and_forward_fills_long_gaps(spark):
    series_by_id = {
        "a": [None, 10, None, None, 40, None, None, None, 1, None],
        "b": [None] * 3 + [5],
        "c": [None],
    }
    rows = [
        (series_id, time, value)
        for series_id, points in series_by_id.items()
        for time, value in enumerate(points)
    ]
    filled_df = series.fill_gaps(
        make_df(spark, "id string, t int, v double", rows), ["id"], "t", "v", max_gap=2
    )
    _, _, interpolated, filled = zip(
        *values(filled_df, "id", "t", "interpolated", "filled")
    )
    assert interpolated == (
        10,
        10,
        20,
        30,
        40,
        None,
        None,
        None,
        1,
        1,
        None,
        None,
        None,
        5,
        None,
    )
    assert filled == (10, 10, 20, 30, 40, 40, 40, 40, 1, 1, 5, 5, 5, 5, None)


def test_duplicates_and_older_vintages_do_not_complete_a_year(spark):
    points = [
        ("2", 2020, 1, 4),
        ("2", 2020, 7, 6),
        ("2", 2021, 1, 8),
        ("2", 2021, 1, 8),
        ("1", 2021, 7, 9),
    ]
    rows = [
        ("S", "us", vintage, date(year, month, 1), value, "macro", 2, "")
        for vintage, year, month, value in points
    ]
    means = series.compute_annual_means(make_df(spark, "series_points", rows))
    assert values(means, "obs_date", "value") == [
        (date(2020, 1, 1), 5),
        (date(2021, 1, 1), None),
    ]


@pytest.mark.parametrize(
    ("as_zero", "expected"),
    [(True, [12, 12, 7, 2, 17, 32]), (False, [12, 12, 17, 22, 27, 32])],
)
def test_suppressed_farm_counts_are_zero_filled_or_interpolated(
    spark, as_zero, expected
):
    operators_by_year = {1997: 999, 2002: 10, 2004: None, 2006: 30}
    rows = [
        ("1", "001", year, *pair)
        for year, n in operators_by_year.items()
        for pair in (("prop", n), ("ws", 2))
    ]
    measures = make_df(
        spark,
        "state_fips string, county_code string, year int, measure string, amount double",
        rows,
    )
    panel = farm.build_census_panel(measures)
    annual_df = farm.interpolate_annual_jobs(
        farm.fill_missing_with_zero(panel) if as_zero else panel, 2001, 2006
    )
    assert [jobs for _, jobs in values(annual_df, "year", "ag_jobs")] == expected


def test_filters_by_any_subset_of_facets(spark, messy, caplog):
    def count_matches(**filters):
        return farm_jobs.farm_facet_query(spark, messy, filters=filters).count()

    assert (
        count_matches()
        == count_matches(year=None)
        > count_matches(year=2007)
        > count_matches(year=2007, source_desc="census")
        > 0
    )
    assert not caplog.text
    assert count_matches(source_desc="CENSUS ") == 0
    assert farm_jobs.farm_facet_values(
        spark, messy, facets=["unit_desc"], filters={"year": 1}
    ).isEmpty()
    assert caplog.text.count("no farm statistics match") == 2


@pytest.mark.parametrize(
    "options", [{"facets": []}, {"facets": ["value"]}, {"filters": {"colour": "red"}}]
)
def test_missing_and_unknown_facets_are_rejected(spark, messy, options):
    with pytest.raises(ValueError, match="facet"):
        farm_jobs.farm_facet_values(spark, messy, **options)


def test_age_bands_use_given_boundaries(spark):
    population_df = make_df(
        spark,
        "population_ages",
        [("1", 0, 2020, age, 1) for age in (-1, 0, 4, 5, 19, 20)],
    )
    assert demographics.pivot_age_bands(
        population_df, (0, 5, 20)
    ).first().asDict().items() >= {
        ("pop05", 2),
        ("pop520", 2),
        ("pop20", 1),
    }


def test_participation_rate_is_ratio_of_sums(spark):
    rows = [
        {"dataset": "labor_force", "laborforce": n, "cni_pop_16pl": pop}
        for n, pop in ((1, 2), (9, 10))
    ]
    assert values(
        demographics.compute_participation_rates(
            make_df(spark, "county_measures", rows)
        ),
        "lfpr",
    ) == [(10 / 12,)]


def test_job_series_are_exported_in_wide_format_per_area_type(spark, messy, tmp_path):
    long_df = forecast.forecast_job_export(spark, messy, str(tmp_path))
    exported = []
    for area_type in ("county", "region", "state"):
        (id_col, *years), *records = read_export_rows(
            spark, tmp_path, "forecast_jobs", f"area_type={area_type}"
        )
        assert id_col == "var" and years == sorted(years)
        exported += [
            (area_type, r[0], int(y), float(v))
            for r in records
            for y, v in zip(years, r[1:])
            if v != "NA"
        ]
    assert sorted(exported) == values(long_df, "area_type", "var", "year", "value")


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (forecast.national_job_export, "national_jobs"),
        (forecast.national_macro_export, "national_macro"),
        (forecast.macro_annual_export, "macro_annual"),
    ],
)
def test_time_series_are_exported_in_wide_format(spark, messy, tmp_path, job, name):
    long_df = job(spark, messy, str(tmp_path)).filter("value IS NOT NULL")
    header, *records = read_export_rows(spark, tmp_path, name)
    dates = [date.fromisoformat(column) for column in header if column[0].isdigit()]
    assert dates == sorted(dates) and header[3] == "vintage"
    exported = [
        (*r[:3], day, float(v))
        for r in records
        for day, v in zip(dates, r[-len(dates) :])
        if v != "NA"
    ]
    assert sorted(exported) == values(long_df, *header[:3], "obs_date", "value")


def test_export_supports_any_number_of_date_columns(spark, tmp_path):
    daily_df = spark.range(10_001).selectExpr(
        "date_add(DATE '1990-01-01', int(id)) AS obs_date", "double(id) AS value"
    )
    df = daily_df.selectExpr("'daily' AS id", "*").union(
        daily_df.filter("value = 7").selectExpr("'a,\"b\"'", "*")
    )
    export_by_date(df, str(tmp_path), "daily", ["id"])
    header, *records = read_export_rows(spark, tmp_path, "daily")
    assert len(header) == 10_002 and header[1:] == sorted(header[1:])
    assert sorted(records) == [
        ['a,"b"', *["NA"] * 7, "7.0", *["NA"] * 9_993],
        ["daily", *(f"{number}.0" for number in range(10_001))],
    ]
    with pytest.raises(Exception, match="a date twice"):
        export_by_date(df.union(df), str(tmp_path), "daily", ["id"])


def test_national_exports_are_stored_as_releases(spark, messy, tmp_path):
    for job in (
        forecast.national_job_export,
        forecast.national_macro_export,
        forecast.national_macro_export,
    ):
        job(spark, messy, str(tmp_path))
    store = get_forecast_release_store(spark, str(tmp_path))
    assert store.releases() == [("2025-08", "v1"), ("2025-09", "v1")]
    assert (
        store.read().filter("list_name = 'jobs'").count()
        == store.read(store.releases()[0]).count()
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (demographic_jobs.demographic_export, "demographics"),
        (demographic_jobs.commuting_export, "commuting"),
    ],
)
def test_panels_are_exported_in_sorted_order(spark, messy, tmp_path, job, name):
    panel = job(spark, messy, str(tmp_path))
    header, *records = read_export_rows(spark, tmp_path, name)
    assert header == panel.columns
    assert [
        (r[0], *[None if text == "NA" else float(text) for text in r[1:]])
        for r in records
    ] == values(panel)


def test_pivot_raises_on_duplicate_period(spark):
    df = make_df(
        spark, "id string, year int, value double", [("a", 2020, 1), ("a", 2020, 2)]
    )
    with pytest.raises(Exception, match="DUPLICATED_MAP_KEY"):
        reshape.pivot_periods(df, ["id"], "year", "value").collect()


def test_selects_columns_by_regex_and_renames_by_function(spark):
    df = make_df(spark, "year int, ws int, incws int, f_inc int", [])
    assert reshape.get_matching_columns(df, "ws|inc", exclude="^f_") == ["ws", "incws"]
    assert reshape.rename_columns(df, str.upper, keep=["year"]).columns == [
        "year",
        "WS",
        "INCWS",
        "F_INC",
    ]
    with pytest.raises(ValueError, match="the name ws"):
        reshape.rename_columns(df, lambda name: name.removeprefix("inc"))
