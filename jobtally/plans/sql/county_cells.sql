-- uses: county_industry_build
WITH placed AS (
    SELECT * FROM county_industry_build WHERE own_code = '5'
    UNION ALL
    SELECT * REPLACE (if(lvl = 1, '1001', '0' || repeat(own_code, lvl - 1)) AS naics)
    FROM county_industry_build WHERE own_code NOT IN ('0', '5')
    UNION ALL
    SELECT * REPLACE (0 AS lvl, '10' AS naics) FROM county_industry_build WHERE lvl = 1
)
SELECT year, lvl, state_fips, county_fips, naics, sum(round(employment * 1200)) / 1200 AS employment,
       sum(wages)::BIGINT AS wages, max(largest_firm) AS largest_firm, sum(total_firms)::BIGINT AS total_firms
FROM placed
GROUP BY ALL
