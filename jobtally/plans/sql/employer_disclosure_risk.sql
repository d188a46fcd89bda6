WITH reports AS (
    SELECT q.year, area_type, area_id, sector_code, concat(ui_acct_num, run) AS seasid,
           coalesce('number ' || ein, 'account ' || ui_acct_num) AS employer,
           coalesce(m1emp::BIGINT + m2emp + m3emp, 0) AS months
    FROM payroll_quarters AS q
    JOIN industry_tree AS t ON t.year = q.year AND naics6_code = naics
    JOIN area_bridge AS b ON b.state_fips = q.state_fips AND county_fips = cnty
    WHERE own_code = '5' AND quarter BETWEEN 1 AND 4 AND cnty <> '900'
)
SELECT year, area_type, area_id, sector_code, count(DISTINCT employer) AS employers,
       count(DISTINCT seasid) AS establishments, sum(months)::BIGINT AS job_months,
       max(own_months)::BIGINT AS top_job_months,
       employers <= 3 OR (job_months > 0 AND 5 * top_job_months >= 4 * job_months) AS at_risk
FROM (
    SELECT *, sum(months) OVER (PARTITION BY year, area_type, area_id, sector_code, employer) AS own_months
    FROM reports
)
GROUP BY year, area_type, area_id, sector_code
