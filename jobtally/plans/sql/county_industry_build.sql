-- uses: firm_listing_build
SELECT year, lvl::INT AS lvl, state_fips, county_fips, own_code,
       [naics1_code, sector_code, naics3_code, naics4_code, naics5_code, naics6_code][lvl] AS naics,
       sum(round(avg_emp_annual * 1200)) / 1200 AS employment, sum(tot_wages_annual)::BIGINT AS wages,
       max(avg_emp_annual) AS largest_firm, count(*) AS total_firms
FROM (SELECT *, unnest(range(1, 7)) AS lvl FROM firm_listing_build)
WHERE naics IS NOT NULL
GROUP BY ALL
