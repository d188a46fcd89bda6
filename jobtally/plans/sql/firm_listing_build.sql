WITH from_reports AS (
    SELECT year, concat(ui_acct_num, run) AS seasid, naics AS naics6_code, own_code, state_fips,
           cnty AS county_fips, lglnm AS lglname, trdnm AS trdname,
           concat_ws(', ', pl_add1, pl_add2) AS pl_add, pl_city, pl_state, pl_zip,
           sum(m1emp::BIGINT + m2emp + m3emp) OVER unit / 12 AS avg_emp_annual,
           (sum(total_wages) OVER unit)::BIGINT AS tot_wages_annual,
           (sum(tax_wages) OVER unit)::BIGINT AS tax_wages_annual
    FROM payroll_quarters
    WHERE quarter BETWEEN 1 AND 4 AND cnty <> '900'
    WINDOW unit AS (PARTITION BY year, concat(ui_acct_num, run), naics, own_code, state_fips, cnty)
    QUALIFY row_number() OVER (unit ORDER BY quarter, report_id) = 1
), both_sources AS (
    SELECT * FROM from_reports
    UNION
    SELECT year, equisesakey, naics, own_code, state_fips, cnty, lglname, trdname, pl_add1, pl_city, pl_state,
           pl_zip, avg_emp::DOUBLE, total_wages, NULL
    FROM payroll_legacy
)
SELECT s.*, naics_year, naics1_code, sector_code, naics3_code, naics4_code, naics5_code
FROM both_sources AS s
JOIN industry_tree USING (year, naics6_code)
