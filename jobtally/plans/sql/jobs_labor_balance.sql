-- uses: total_jobs_estimate, county_labor_series
WITH adjustments AS (
    SELECT year, state_fips || printf('%03d', countyfips) AS area_id,
           sum(all_jobs) FILTER (dataset = 'multiple_jobs')
               / nullif(sum(primary_jobs) FILTER (dataset = 'multiple_jobs'), 0) AS mjhr,
           (sum(net_commute) FILTER (dataset = 'commute'))::BIGINT AS net_commute
    FROM county_measures
    GROUP BY ALL
), residents AS (
    SELECT year, state_fips || county_fips AS area_id, avg(value) AS surveyed_workers
    FROM county_labor_series WHERE var = 'empl'
    GROUP BY ALL
)
SELECT year, area_id, jobs, mjhr, net_commute, jobs / nullif(mjhr, 0) - net_commute AS implied_workers,
       surveyed_workers
FROM total_jobs_estimate
LEFT JOIN adjustments USING (year, area_id)
LEFT JOIN residents USING (year, area_id)
WHERE area_type = 'county' AND lvl = 0
