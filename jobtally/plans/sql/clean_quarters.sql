SELECT report_id, ein, year, quarter AS qtr, concat(ui_acct_num, run) AS seasid, naics, own_code, state_fips,
       cnty AS county_fips, (m1emp::BIGINT + m2emp + m3emp) / 3 AS avg_emp,
       (m1emp::BIGINT + m2emp + m3emp) / 12 AS avg_emp_annual_share, total_wages, tax_wages
FROM payroll_quarters
WHERE quarter BETWEEN 1 AND 4 AND cnty <> '900'
