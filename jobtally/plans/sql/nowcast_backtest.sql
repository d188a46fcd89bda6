-- uses: proprietor_area_cells, payroll_growth
WITH pairs AS (
    SELECT year, area_type, naics, prop, earlier, earlier * (1 + coalesce(ws_change, 0)) AS guess
    FROM proprietor_area_cells
    JOIN (SELECT year + 1 AS year, lvl, area_type, area_id, naics, prop AS earlier FROM proprietor_area_cells)
        USING (year, lvl, area_type, area_id, naics)
    LEFT JOIN payroll_growth USING (year, lvl, area_type, area_id, naics)
    WHERE lvl = 2 AND prop IS NOT NULL AND earlier IS NOT NULL
)
SELECT year, area_type, naics, count(*) AS pairs, sum(prop)::BIGINT AS actual, sum(guess) AS predicted,
       round(sum(abs(guess - prop)), 9) AS nowcast_error, sum(abs(earlier - prop))::BIGINT AS carry_error
FROM pairs
GROUP BY ALL
