"""Spark SQL definitions of the persistent catalog views, which cannot depend on Python code.

Each view returns the same rows as the job of the same name. Names in braces are placeholders for tables or views,
and ``tasks`` is the number of shuffle tasks. The county industry table is bucketed by year and state, so
aggregations within a state need no shuffle.
"""

from jobtally.functions.codes import (
    ALL_INDUSTRIES,
    CELL_KEY,
    GROUP_LEVEL,
    LEVEL_COLUMNS,
    TOTAL_LEVEL,
    UNKNOWN_COUNTY,
)
from jobtally.operators.cells import DOUBLE_LISTED_YEAR, OWNERSHIP_INDUSTRY_CODE_SQL
from jobtally.operators.proprietors import LEVELS, SOURCE_TOTAL_CODE

# Sum jobs as integer multiples of 1/300 so that rounding does not depend on summation order.
_JOBS_SUM_EXPR = "sum(bigint(rint(employment * 300))) / 300"
_LEVEL_CODES = ", ".join(
    f"{level}, {column}" for level, column in LEVEL_COLUMNS.items()
)


def _build_payroll_areas_sql(area_filter: str, *extra_group_cols: str) -> str:
    """Build the payroll cell query for areas matching ``area_filter``.

    Each of ``extra_group_cols`` must be constant within an area.
    """
    return f"""
        SELECT year, lvl, area_type, area_id, naics, bigint(rint({_JOBS_SUM_EXPR})) AS employment, sum(wages) AS wages,
               bigint(rint(max(largest_firm))) AS largest_firm, sum(total_firms) AS total_firms
        FROM {{county_cells}} JOIN (
            SELECT state_fips, county_fips, area_type, area_id,
                   min(state_fips) OVER area != max(state_fips) OVER area AS spans_states
            FROM {{area_bridge}}
            WINDOW area AS (PARTITION BY area_type, area_id)
        ) USING (state_fips, county_fips)
        WHERE {area_filter} AND (county_fips != '{UNKNOWN_COUNTY}' OR year != {DOUBLE_LISTED_YEAR})
        GROUP BY {", ".join([*CELL_KEY, *extra_group_cols])}"""


VIEWS = {
    "clean_quarters": f"""
        SELECT report_id, ein, year, quarter AS qtr, concat_ws('', ui_acct_num, run) AS seasid, naics, own_code,
               state_fips, cnty AS county_fips, (bigint(m1emp) + m2emp + m3emp) / 3 AS avg_emp,
               (bigint(m1emp) + m2emp + m3emp) / 3 / 4 AS avg_emp_annual_share, total_wages, tax_wages
        FROM {{payroll_quarters}}
        WHERE quarter BETWEEN 1 AND 4 AND cnty != '{UNKNOWN_COUNTY}'""",
    "county_cells": f"""
        SELECT year, place.level AS lvl, state_fips, county_fips, place.code AS naics, {_JOBS_SUM_EXPR} AS employment,
               sum(wages) AS wages, max(largest_firm) AS largest_firm, sum(total_firms) AS total_firms
        FROM {{county_industry_build}}
        LATERAL VIEW stack(2, lvl, {OWNERSHIP_INDUSTRY_CODE_SQL}, {TOTAL_LEVEL}, if(lvl = {GROUP_LEVEL}, '{ALL_INDUSTRIES}', NULL))
            place AS level, code
        WHERE place.code IS NOT NULL
        GROUP BY year, place.level, state_fips, county_fips, place.code""",
    "payroll_area_cells": f"""
        {_build_payroll_areas_sql("NOT spans_states", "state_fips")}
        UNION ALL
        {_build_payroll_areas_sql("spans_states")}""",
    "proprietor_county_rows": f"""
        SELECT year, state_fips, county AS county_fips, naics,
               if(naics = '{ALL_INDUSTRIES}', {TOTAL_LEVEL}, lvl) AS lvl,
               nestab AS prop, nrcptot AS inc, nestab_f AS f_prop, nrcptot_f AS f_inc
        FROM (
            SELECT *, vintage AS year, if(industry_code = '{SOURCE_TOTAL_CODE}', '{ALL_INDUSTRIES}', industry_code) AS naics
            FROM {{proprietor_survey}}
        ) LEFT JOIN (
            SELECT year, naics, min(lvl) AS lvl
            FROM {{industry_tree}} LATERAL VIEW stack({len(LEVEL_COLUMNS)}, {_LEVEL_CODES}) codes AS lvl, naics
            GROUP BY year, naics
        ) USING (year, naics)""",
    "proprietor_area_cells": f"""
        SELECT year, lvl, area_type, area_id, naics, sum(prop) AS prop, sum(inc) AS inc,
               count(f_prop) AS f_prop, count(f_inc) AS f_inc
        FROM (
            SELECT /*+ REPARTITION({{tasks}}, year, naics) */ * FROM {{proprietor_county_rows}} WHERE lvl IN {LEVELS}
        ) LEFT JOIN {{area_bridge}} USING (state_fips, county_fips)
        GROUP BY year, lvl, area_type, area_id, naics""",
}
