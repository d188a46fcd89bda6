-- uses: publication_cells
WITH trials AS (
    SELECT *, unnest([2, 3, 5]) AS max_firms
    FROM (SELECT *, unnest([70, 80, 90]) AS share_pct FROM publication_cells)
), tested AS (
    SELECT *, (firms <= max_firms + 1e-9 OR (jobs <> 0 AND largest_firm / jobs >= share_pct / 100 - 1e-9))
              AND (public_jobs IS NULL OR abs(jobs - public_jobs) > 1 + 1e-9) AS flag
    FROM trials
), covered AS (
    SELECT *, NOT flag AND sum(flag::INT) OVER peers = 1
              AND row_number() OVER (peers ORDER BY flag, round(jobs, 9), naics) = 1 AS extra
    FROM tested
    WINDOW peers AS (PARTITION BY share_pct, max_firms, year, lvl, area_type, area_id)
)
SELECT share_pct, max_firms, year, area_type, count(*) AS cells, count(*) FILTER (flag) AS initial_cells,
       count(*) FILTER (extra) AS additional_cells, sum(if(flag OR extra, jobs, 0)) AS hidden_jobs
FROM covered
GROUP BY ALL
