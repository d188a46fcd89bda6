-- uses: labor_series_catalog
SELECT DISTINCT state_fips, county_fips, var, geo, obs_date, series_id, year(obs_date)::INT AS year, value
FROM series_points
JOIN labor_series_catalog USING (series_id)
QUALIFY rank() OVER (PARTITION BY series_id, geo ORDER BY vintage DESC) = 1
