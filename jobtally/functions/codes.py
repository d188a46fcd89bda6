"""Industry, ownership and area codes, and the keys built from them. Codes are always strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr

# Reserved industry codes.
ALL_INDUSTRIES = "10"
FARM_SECTOR = "11"
GOVERNMENT_GROUP = "1001"
GOVERNMENT_PREFIX = "0"
GOVERNMENT_SECTORS = ("01", "02", "03")  # federal, state, local

# Ownership codes. All other values denote government ownership.
ALL_OWNERSHIP_CODE = "0"
PRIVATE_OWNERSHIP_CODE = "5"

# Placeholder county codes that do not refer to a real county.
STATEWIDE = "000"
UNKNOWN_COUNTY = "900"

# Maps each industry hierarchy level to its column. Level 0 is the all-industry total.
LEVEL_COLUMNS = {
    1: "naics1_code",
    2: "sector_code",
    3: "naics3_code",
    4: "naics4_code",
    5: "naics5_code",
    6: "naics6_code",
}
TOTAL_LEVEL = 0
GROUP_LEVEL = 1
SECTOR_LEVEL = 2
SUBSECTOR_LEVEL = 3
ALL_LEVELS = (TOTAL_LEVEL, *LEVEL_COLUMNS)

COUNTY = ("state_fips", "county_fips")
AREA_KEY = ("area_type", "area_id")
CELL_KEY = ("year", "lvl", *AREA_KEY, "naics")
CELL_KEY_SCHEMA = "year int, lvl int, area_type string, area_id string, naics string"


def establishment_id() -> Column:
    """Build the establishment id from the UI account number and the reporting unit number, if present."""
    return expr("concat_ws('', ui_acct_num, run)")


def has_valid_quarter() -> Column:
    """Return whether a report's quarter is between 1 and 4. Never null."""
    return expr("quarter IS NOT NULL AND quarter >= 1 AND quarter <= 4")


def has_known_county() -> Column:
    """Return whether a report has a known county code. Never null."""
    return expr(f"cnty IS NOT NULL AND cnty != '{UNKNOWN_COUNTY}'")


def county_area_id() -> Column:
    """Build a county's area id by concatenating ``state_fips`` and ``county_fips``."""
    return concat(*COUNTY)


def local_code(area_id: str) -> Column:
    """Extract the county or region code from the last three characters of an area id."""
    return expr(f"right({area_id}, 3)")


def state_code(area_id: str) -> Column:
    """Extract the state code prefix from an area id."""
    return expr(f"left({area_id}, length({area_id}) - 3)")


def is_government() -> Column:
    """Return whether a cell below level 1 is a government sector rather than a private industry."""
    return col("naics").startswith(GOVERNMENT_PREFIX)


def external_code_columns() -> dict[str, Column]:
    """Map a cell to the ``own_code`` and ``industry_code`` used by sources that code the two separately."""
    is_total = f"lvl = {TOTAL_LEVEL}"
    is_gov_sector = f"naics IN {GOVERNMENT_SECTORS}"
    ownership_sql = f"CASE WHEN {is_total} THEN '{ALL_OWNERSHIP_CODE}' WHEN {is_gov_sector} THEN substr(naics, 2) ELSE '{PRIVATE_OWNERSHIP_CODE}' END"
    industry_sql = f"if({is_total} OR {is_gov_sector}, '{ALL_INDUSTRIES}', naics)"
    return {"own_code": expr(ownership_sql), "industry_code": expr(industry_sql)}
