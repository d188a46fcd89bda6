-- uses: total_jobs_estimate
WITH tested AS (
    SELECT j.year, area_type, area_id, naics, jobs,
           (SELECT min(sector_code) FROM industry_tree AS t WHERE t.year = j.year AND naics3_code = naics)
               AS sector_code,
           (firms <= 3 + 1e-9 OR (jobs <> 0 AND largest_firm / jobs >= 0.8 - 1e-9))
               AND coalesce(abs(jobs - annual_avg_emplvl) > 1 + 1e-9, true) AS flag
    FROM total_jobs_estimate AS j
    LEFT JOIN public_annual AS p
           ON p.year = j.year AND area_fips = area_id AND own_code = '5' AND industry_code = naics
    WHERE lvl = 3 AND area_id IS NOT NULL AND naics NOT LIKE '0%'
), covered AS (
    SELECT *, NOT flag AND sum(flag::INT) OVER peers = 1
              AND row_number() OVER (peers ORDER BY flag, round(jobs, 9), naics) = 1 AS extra
    FROM tested
    WINDOW peers AS (PARTITION BY year, area_type, area_id, sector_code)
)
SELECT year, area_type, area_id, naics, sector_code, flag AS initial_suppression,
       extra AS additional_suppression, if(flag OR extra, NULL, jobs) AS final_jobs
FROM covered
