-- uses: proprietor_area_cells, payroll_growth
WITH examples AS (
    SELECT naics, ws_change AS x, prop / w - 1 AS y, w
    FROM proprietor_area_cells
    JOIN (SELECT year + 1 AS year, lvl, area_type, area_id, naics, prop AS w FROM proprietor_area_cells)
        USING (year, lvl, area_type, area_id, naics)
    JOIN payroll_growth USING (year, lvl, area_type, area_id, naics)
    WHERE lvl = 2 AND area_type = 'county' AND prop > 0 AND w > 0
), means AS (
    SELECT naics, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my FROM examples GROUP BY ALL
), lines AS (
    SELECT naics, mx, my, count(*) AS examples,
           CASE WHEN count(DISTINCT x) > 1
                THEN sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) * (x - mx)) END AS slope
    FROM examples JOIN means USING (naics)
    GROUP BY ALL
)
SELECT naics, examples, my - slope * mx AS intercept, slope FROM lines
