WITH months AS (
    SELECT area_type, area_id, sector_code, q.year, month, sum(heads)::BIGINT AS jobs
    FROM (
        SELECT *, unnest([m1emp, m2emp, m3emp]) AS heads, 3 * quarter + unnest([-2, -1, 0]) AS month
        FROM payroll_quarters WHERE quarter BETWEEN 1 AND 4 AND cnty <> '900'
    ) AS q
    JOIN industry_tree AS t ON t.year = q.year AND naics6_code = naics
    JOIN area_bridge AS b ON b.state_fips = q.state_fips AND county_fips = cnty
    WHERE heads IS NOT NULL
    GROUP BY ALL
)
SELECT months.*, months.jobs - earlier.jobs AS change_12m
FROM months
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM months) AS earlier
    USING (area_type, area_id, sector_code, year, month)
