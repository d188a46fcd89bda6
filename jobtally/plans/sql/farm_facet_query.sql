SELECT short_desc, sector_desc, group_desc, commodity_desc, class_desc, statisticcat_desc, domaincat_desc,
       unit_desc, state_fips, county_code, county_name, year, value
FROM farm_census
WHERE source_desc = 'CENSUS' AND agg_level_desc = 'COUNTY' AND domain_desc = 'TOTAL' AND year = 2022
