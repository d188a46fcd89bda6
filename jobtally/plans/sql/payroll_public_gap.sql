-- uses: payroll_area_cells
WITH ours AS (
    SELECT year, area_id, naics, sum(employment)::BIGINT AS employment
    FROM payroll_area_cells
    WHERE area_type IN ('county', 'state') AND lvl IN (2, 3) AND naics NOT LIKE '0%'
    GROUP BY ALL
), theirs AS (
    SELECT year, area_fips AS area_id, industry_code AS naics, annual_avg_emplvl AS public_jobs,
           disclosure_code
    FROM public_annual
    WHERE own_code = '5' AND agglvl_code IN ('54', '55', '74', '75')
)
SELECT year, area_id, naics, employment, public_jobs,
       CASE WHEN theirs.year IS NULL THEN 'only_reports'
            WHEN ours.year IS NULL THEN 'only_public'
            WHEN disclosure_code = 'N' THEN 'withheld'
            WHEN abs(employment - public_jobs) <= 1 THEN 'agrees'
            WHEN abs(employment - public_jobs) > 1 THEN 'differs'
            ELSE 'unknown' END AS status
FROM ours
FULL JOIN theirs USING (year, area_id, naics)
