SELECT state_fips, concat(ui_acct_num, run) AS seasid, year, quarter, count(*) AS row_count,
       count(DISTINCT report_id) AS filings
FROM payroll_quarters
GROUP BY ALL
HAVING count(*) > 1
