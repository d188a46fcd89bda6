-- uses: proprietor_area_cells, payroll_growth
WITH moved AS (
    SELECT p.year + 1 AS year, p.lvl, p.area_type, p.area_id, p.naics,
           prop * (1 + coalesce(ws_change, 0)) AS prop, inc * (1 + coalesce(ws_change, 0)) AS inc,
           f_prop, f_inc
    FROM proprietor_area_cells AS p
    LEFT JOIN payroll_growth AS g
           ON g.year = p.year + 1 AND g.lvl = p.lvl AND g.area_type = p.area_type
          AND g.area_id = p.area_id AND g.naics = p.naics
    WHERE p.naics <> '10' AND p.year = (SELECT max(year) FROM proprietor_area_cells WHERE naics <> '10')
)
SELECT * FROM proprietor_area_cells
UNION ALL
SELECT * FROM moved
UNION ALL
SELECT year, 0, area_type, area_id, '10', sum(coalesce(prop, 0)), sum(coalesce(inc, 0)), NULL, NULL
FROM moved AS m
WHERE lvl = 2 AND NOT EXISTS (
    SELECT 1 FROM proprietor_area_cells AS p
    WHERE p.lvl = 0 AND p.year = m.year
      AND p.area_type IS NOT DISTINCT FROM m.area_type AND p.area_id IS NOT DISTINCT FROM m.area_id
)
GROUP BY year, area_type, area_id
