-- uses: publication_cells
WITH tested AS (
    SELECT *, (firms <= 3 + 1e-9 OR (jobs <> 0 AND largest_firm / jobs >= 0.8 - 1e-9))
              AND (public_jobs IS NULL OR abs(jobs - public_jobs) > 1 + 1e-9) AS flag
    FROM publication_cells
), covered AS (
    SELECT *, NOT flag AND sum(flag::INT) OVER peers = 1
              AND row_number() OVER (peers ORDER BY flag, round(jobs, 9), naics) = 1 AS extra
    FROM tested
    WINDOW peers AS (PARTITION BY year, lvl, area_type, area_id)
)
SELECT year, lvl, area_type, area_id, naics, flag AS initial_suppression, extra AS additional_suppression,
       flag OR extra AS final_suppression, if(flag OR extra, NULL, jobs) AS final_jobs
FROM covered
