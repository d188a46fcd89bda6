SELECT series_id, geo, var, make_date(year(p.obs_date), 1, 1) AS obs_date, vintage,
       CASE WHEN count(p.value) = max(periods_per_year) THEN avg(p.value) END AS value
FROM (
    SELECT DISTINCT * FROM series_points WHERE provider = 'macro'
    QUALIFY rank() OVER (PARTITION BY series_id, geo ORDER BY vintage DESC) = 1
) AS p
JOIN (SELECT DISTINCT series_id, var FROM series_catalog WHERE list_name = 'macro') USING (series_id)
WHERE year(p.obs_date) >= 1990 AND var IS NOT NULL
GROUP BY ALL
