-- uses: suppression_flags, publication_cells
WITH hidden AS (
    SELECT year, area_type, area_id, lvl, jobs
    FROM suppression_flags
    JOIN publication_cells USING (year, lvl, area_type, area_id, naics)
    WHERE final_suppression
)
SELECT 'area' AS scope, year, area_type, area_id, lvl, sum(jobs) AS total_jobs FROM hidden GROUP BY ALL
UNION ALL
SELECT 'all', year, area_type, NULL, lvl, sum(jobs) FROM hidden GROUP BY ALL
