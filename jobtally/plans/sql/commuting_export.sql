SELECT *
FROM (
    SELECT state_fips, year, sum(coalesce(net_commute, 0))::BIGINT AS lehd_commute
    FROM county_measures WHERE dataset = 'commute'
    GROUP BY ALL
)
JOIN (
    SELECT state_fips, year, sum(coalesce(all_jobs, 0)) / nullif(sum(primary_jobs), 0) AS lehd_mjhr
    FROM county_measures WHERE dataset = 'multiple_jobs'
    GROUP BY ALL
) USING (state_fips, year)
