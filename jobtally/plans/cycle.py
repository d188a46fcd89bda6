"""Dates of the current production cycle, used as defaults for job options."""

# The reference year of the estimates and the most recent farm census year before it.
ESTIMATE_YEAR = 2024
FARM_CENSUS_YEAR = 2022

# The forecasting model's first year, and the vintages of the national job series and the other national series.
FIRST_MODEL_YEAR = 1990
JOBS_VINTAGE = "2025-08"
NATIONAL_VINTAGE = "2025-09"
