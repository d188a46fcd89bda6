-- uses: publication_cells
WITH tested AS (
    SELECT *, (largest_firm / nullif(jobs, 0) >= 0.8 - 1e-9 OR firms <= 3 + 1e-9)
              AND abs(jobs - public_jobs) > 1 + 1e-9 AS flag
    FROM publication_cells
), complements AS (
    SELECT year, lvl, area_type, area_id,
           first(naics ORDER BY round(jobs, 9), naics) FILTER (NOT flag) AS naics, true AS chosen
    FROM tested
    GROUP BY year, lvl, area_type, area_id
    HAVING count(*) FILTER (flag) = 1 AND count(flag) = count(*)
)
SELECT year, lvl, area_type, area_id, naics, flag AS initial_suppression,
       chosen IS NOT NULL AS additional_suppression, flag OR chosen IS NOT NULL AS final_suppression,
       CASE WHEN NOT final_suppression THEN jobs END AS final_jobs,
       CASE WHEN NOT final_suppression THEN largest_firm END AS largest_firm
FROM tested
LEFT JOIN complements USING (year, lvl, area_type, area_id, naics)
