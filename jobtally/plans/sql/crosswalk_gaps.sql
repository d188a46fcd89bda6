WITH payroll AS (
    SELECT 'payroll_quarters' AS source, state_fips, year, naics, cnty, total_wages FROM payroll_quarters
    UNION ALL
    SELECT 'payroll_legacy', state_fips, year, naics, cnty, total_wages FROM payroll_legacy
), gaps AS (
    SELECT *, 'industry' AS gap, naics AS code
    FROM payroll AS p ANTI JOIN industry_tree AS t ON t.year = p.year AND naics6_code = naics
    UNION ALL
    SELECT *, 'county', cnty
    FROM payroll AS p ANTI JOIN area_bridge AS b ON b.state_fips = p.state_fips AND county_fips = cnty
)
SELECT source, gap, state_fips, year, code, count(*) AS row_count,
       sum(coalesce(total_wages, 0))::BIGINT AS wages
FROM gaps
GROUP BY ALL
