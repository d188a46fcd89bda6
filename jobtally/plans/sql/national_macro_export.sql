SELECT DISTINCT series_id, geo, var, obs_date, vintage, value
FROM (
    SELECT * FROM series_points WHERE provider = 'forecast'
    QUALIFY rank() OVER (PARTITION BY series_id, geo ORDER BY vintage DESC) = 1
)
JOIN series_catalog USING (series_id)
WHERE year(obs_date) >= 1990 AND list_name = 'national' AND var IS NOT NULL
