-- uses: county_cells
SELECT year, lvl, area_type, area_id, naics,
       round_even(sum(round(employment * 1200)) / 1200, 0)::BIGINT AS employment, sum(wages)::BIGINT AS wages,
       round_even(max(largest_firm), 0)::BIGINT AS largest_firm, sum(total_firms)::BIGINT AS total_firms
FROM county_cells
JOIN area_bridge USING (state_fips, county_fips)
WHERE year <> 2006 OR county_fips <> '900'
GROUP BY ALL
