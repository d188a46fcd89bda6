-- uses: county_industry_build
SELECT *, EXISTS (
           FROM payroll_quarters AS q
           WHERE q.state_fips = c.state_fips AND q.year = c.year AND received_at >= TIMESTAMP '2025-01-01'
       ) AS refreshed
FROM county_industry_build AS c
