WITH RECURSIVE private AS (
    SELECT *, area_fips[:-4] || '000' AS state, disclosure_code IS NOT DISTINCT FROM 'N' AS withheld
    FROM public_annual WHERE own_code = '5'
), shown AS (
    SELECT *, annual_avg_emplvl AS jobs FROM private WHERE NOT withheld AND annual_avg_emplvl IS NOT NULL
), county_targets AS (
    SELECT t.year, t.area_fips, greatest(max(t.jobs) - coalesce(sum(c.jobs), 0), 0) AS county_target
    FROM shown AS t
    LEFT JOIN shown AS c ON c.year = t.year AND c.area_fips = t.area_fips AND c.agglvl_code = '74'
    WHERE t.industry_code = '10'
    GROUP BY ALL
), sector_targets AS (
    SELECT t.year, t.state, t.industry_code,
           greatest(max(t.jobs) - coalesce(sum(c.jobs), 0), 0) AS sector_target
    FROM shown AS t
    LEFT JOIN shown AS c
           ON c.year = t.year AND c.state = t.state AND c.industry_code = t.industry_code
          AND c.agglvl_code = '74'
    WHERE t.area_fips = t.state
    GROUP BY ALL
), fitted AS (
    SELECT 0 AS pass, year, area_fips, state, industry_code, county_target, sector_target,
           greatest(coalesce(annual_avg_estabs, 0), 0) AS jobs
    FROM private
    LEFT JOIN county_targets USING (year, area_fips)
    LEFT JOIN sector_targets USING (year, state, industry_code)
    WHERE withheld AND agglvl_code = '74'
    UNION ALL
    SELECT * REPLACE (pass + 1 AS pass, coalesce(
        jobs * sector_target / nullif(sum(jobs) OVER (PARTITION BY year, state, industry_code), 0), jobs
    ) AS jobs)
    FROM (
        SELECT * REPLACE (coalesce(
            jobs * county_target / nullif(sum(jobs) OVER (PARTITION BY year, area_fips), 0), jobs
        ) AS jobs)
        FROM fitted
        WHERE pass < 10
    )
)
SELECT area_fips, year, industry_code, jobs AS estimated_jobs FROM fitted WHERE pass = 10
