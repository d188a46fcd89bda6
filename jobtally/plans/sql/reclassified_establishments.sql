WITH kept AS (
    SELECT *, concat(ui_acct_num, run) AS seasid
    FROM payroll_quarters WHERE quarter BETWEEN 1 AND 4 AND cnty <> '900'
    QUALIFY row_number() OVER (PARTITION BY state_fips, seasid, year, quarter
                               ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT state_fips, seasid, year, quarter, lag(naics) OVER past AS prev_naics, naics,
       lag(cnty) OVER past AS prev_cnty, cnty, lag(own_code) OVER past AS prev_own_code, own_code,
       (m1emp::BIGINT + m2emp + m3emp) / 3 AS avg_emp
FROM kept
WINDOW past AS (PARTITION BY state_fips, seasid ORDER BY year, quarter)
QUALIFY row_number() OVER past > 1
    AND (prev_naics IS DISTINCT FROM naics OR prev_cnty <> cnty OR prev_own_code IS DISTINCT FROM own_code)
