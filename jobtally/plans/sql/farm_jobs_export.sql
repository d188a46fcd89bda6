-- uses: farm_census_panel
WITH known AS (SELECT * FROM farm_census_panel WHERE year BETWEEN 2001 AND 2024),
grid AS (
    SELECT *, unnest(range(2001, 2025))::INT AS year,
           (SELECT min(if(c.county_code = '000', state_alpha, county_name)) FROM farm_census AS f
            WHERE f.state_fips = c.state_fips AND c.county_code IN ('000', f.county_code)) AS county_name
    FROM (SELECT DISTINCT state_fips, county_code FROM farm_census_panel) AS c
)
SELECT g.state_fips, g.county_code AS area_id, g.year, county_name, '11' AS naics,
       CASE WHEN a.year < b.year THEN a.jobs + (b.jobs - a.jobs) * (g.year - a.year) / (b.year - a.year)
            ELSE coalesce(a.jobs, b.jobs) END AS ag_jobs
FROM grid AS g
ASOF LEFT JOIN known AS a
     ON a.state_fips = g.state_fips AND a.county_code = g.county_code AND g.year >= a.year
ASOF LEFT JOIN known AS b
     ON b.state_fips = g.state_fips AND b.county_code = g.county_code AND g.year <= b.year
