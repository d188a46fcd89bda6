SELECT report_id, nullif(nullif(state_fips, ''), 'NA') AS state_fips, year, quarter,
       nullif(nullif(COLUMNS('^(ein|ui_acct_num|run|lglnm|trdnm|pl_add2|pl_zip|naics|cnty)$'), ''), 'NA'),
       latitude, m1emp, total_wages
FROM payroll_quarters
