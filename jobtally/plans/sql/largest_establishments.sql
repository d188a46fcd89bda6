-- uses: firm_listing_build
SELECT year, area_type, area_id, sector_code,
       row_number() OVER (PARTITION BY year, area_type, area_id, sector_code
                          ORDER BY avg_emp_annual DESC, seasid, naics6_code, lglname)::INT AS size_rank,
       seasid, naics6_code, lglname, avg_emp_annual
FROM firm_listing_build
JOIN area_bridge USING (state_fips, county_fips)
WHERE avg_emp_annual IS NOT NULL AND (year <> 2006 OR county_fips <> '900')
QUALIFY size_rank <= 3
