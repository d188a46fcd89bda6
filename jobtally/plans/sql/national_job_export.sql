SELECT DISTINCT series_id, geo, 'jobs_' || ind || '_' || geo AS var, obs_date, value, p.description
FROM series_points AS p
JOIN series_catalog USING (series_id)
WHERE provider = 'forecast' AND vintage = '2025-08' AND year(obs_date) >= 1990
  AND list_name = 'jobs' AND ind IS NOT NULL
