-- uses: total_jobs_estimate
SELECT year, area_type, area_id, naics, jobs,
       jobs / nullif(sum(jobs) OVER (PARTITION BY year, area_type, area_id), 0) AS area_share,
       sum(if(area_type = 'state', jobs, 0)) OVER (PARTITION BY year, naics)
           / nullif(sum(if(area_type = 'state', jobs, 0)) OVER (PARTITION BY year), 0) AS overall_share,
       area_share / nullif(overall_share, 0) AS quotient
FROM total_jobs_estimate
WHERE lvl = 2 AND area_id IS NOT NULL
