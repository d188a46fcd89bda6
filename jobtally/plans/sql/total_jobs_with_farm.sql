-- uses: total_jobs_estimate, farm_jobs_export
SELECT j.year, lvl, area_type, j.area_id, j.naics, ws, prop, coalesce(f.ag_jobs, 0) AS ag_jobs,
       ws + prop + coalesce(f.ag_jobs, 0) AS jobs
FROM total_jobs_estimate AS j
LEFT JOIN farm_jobs_export AS f
       ON f.naics = j.naics AND f.year = j.year AND f.state_fips || f.area_id = j.area_id
