-- uses: county_labor_series
WITH counties AS (
    SELECT state_fips, county_fips, year, avg(value) FILTER (var = 'unem') AS idle,
           avg(value) FILTER (var = 'empl') AS working
    FROM county_labor_series
    GROUP BY ALL
)
SELECT year, area_type, area_id, sum(idle) AS unem, sum(working) AS empl,
       100 * sum(idle) / nullif(sum(idle) + sum(working), 0) AS ur, count(*) AS counties
FROM counties
JOIN area_bridge USING (state_fips, county_fips)
WHERE idle IS NOT NULL AND working IS NOT NULL
GROUP BY ALL
