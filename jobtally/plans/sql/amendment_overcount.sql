WITH marked AS (
    SELECT state_fips, year, coalesce(m1emp::BIGINT + m2emp + m3emp, 0) AS months,
           coalesce(total_wages, 0) AS pay,
           row_number() OVER (PARTITION BY state_fips, concat(ui_acct_num, run), year, quarter
                              ORDER BY received_at DESC, report_id DESC) > 1 AS surplus
    FROM payroll_quarters
    WHERE quarter BETWEEN 1 AND 4 AND cnty <> '900'
)
SELECT state_fips, year, count(*) AS reports, count(*) FILTER (surplus) AS surplus_reports,
       sum(months) / 12 AS jobs, sum(if(surplus, months, 0)) / 12 AS surplus_jobs,
       sum(pay)::BIGINT AS wages, sum(if(surplus, pay, 0))::BIGINT AS surplus_wages
FROM marked
GROUP BY ALL
