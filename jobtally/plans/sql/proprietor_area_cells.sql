-- uses: proprietor_county_rows
SELECT year, lvl, area_type, area_id, naics, sum(prop)::BIGINT AS prop, sum(inc)::BIGINT AS inc,
       count(f_prop) AS f_prop, count(f_inc) AS f_inc
FROM proprietor_county_rows
LEFT JOIN area_bridge USING (state_fips, county_fips)
WHERE lvl IN (0, 2, 3)
GROUP BY ALL
