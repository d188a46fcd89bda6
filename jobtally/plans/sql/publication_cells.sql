-- uses: total_jobs_estimate
SELECT j.year, lvl, area_type, area_id, naics, jobs, firms, largest_firm, annual_avg_emplvl AS public_jobs
FROM total_jobs_estimate AS j
LEFT JOIN public_annual AS p
       ON p.year = j.year AND p.area_fips = j.area_id
      AND p.own_code = CASE WHEN lvl = 0 THEN '0' WHEN naics LIKE '0%' THEN naics[2] ELSE '5' END
      AND p.industry_code = if(naics LIKE '0%', '10', naics)
WHERE area_id IS NOT NULL AND lvl IN (0, 2) AND (naics NOT LIKE '0%' OR naics IN ('01', '02', '03'))
