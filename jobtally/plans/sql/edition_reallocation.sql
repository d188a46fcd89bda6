-- uses: firm_listing_build
WITH RECURSIVE carried AS (
    SELECT year, state_fips, year AS step, naics6_code AS code, sum(coalesce(avg_emp_annual, 0)) AS jobs,
           sum(coalesce(tot_wages_annual, 0))::DOUBLE AS pay
    FROM firm_listing_build
    GROUP BY ALL
    UNION ALL
    SELECT year, state_fips, step + 1, unnest(heirs), jobs / len(heirs), pay / len(heirs)
    FROM (
        SELECT c.*, coalesce(nullif(list_distinct(next_codes), []), [code]) AS heirs
        FROM carried AS c
        LEFT JOIN industry_tree AS t ON t.year = step AND t.naics6_code = code
        WHERE step < (SELECT max(year) FROM industry_tree)
    )
)
SELECT year, state_fips, code AS naics6_code, sum(jobs) AS employment, sum(pay) AS wages
FROM carried
WHERE step = (SELECT max(year) FROM industry_tree)
GROUP BY ALL
