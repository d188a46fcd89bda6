WITH checked AS (
    SELECT *, CASE
        WHEN coalesce(quarter, 0) NOT BETWEEN 1 AND 4 THEN 'bad_quarter'
        WHEN coalesce(cnty, '900') = '900' THEN 'no_county'
        WHEN NOT EXISTS (FROM industry_tree AS t WHERE t.year = q.year AND naics6_code = naics)
            THEN 'unknown_industry'
        WHEN NOT EXISTS (FROM area_bridge AS b WHERE b.state_fips = q.state_fips AND county_fips = cnty)
            THEN 'unmapped_county'
        WHEN m1emp IS NULL OR m2emp IS NULL OR m3emp IS NULL THEN 'missing_month'
        ELSE 'ok' END AS verdict
    FROM payroll_quarters AS q
)
SELECT state_fips, year, verdict, count(*) AS reports, sum(coalesce(total_wages, 0))::BIGINT AS wages
FROM checked
GROUP BY ALL
