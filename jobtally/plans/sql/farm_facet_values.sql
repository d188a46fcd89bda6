SELECT DISTINCT param, param_value
FROM (SELECT * REPLACE (year::VARCHAR AS year) FROM farm_census WHERE source_desc = 'CENSUS' AND year = 2022)
UNPIVOT (param_value FOR param IN (
    source_desc, sector_desc, group_desc, commodity_desc, class_desc, statisticcat_desc, state_alpha,
    state_fips, agg_level_desc, domain_desc, domaincat_desc, unit_desc, year
))
