-- uses: total_jobs_estimate
WITH totals AS (SELECT * FROM total_jobs_estimate WHERE lvl = 0),
sectors AS (
    SELECT year, area_type, area_id, sum(ws)::BIGINT AS ws, sum(prop) AS prop
    FROM total_jobs_estimate WHERE lvl = 2
    GROUP BY ALL
)
SELECT year, area_type, area_id, totals.jobs AS total_jobs,
       coalesce(totals.ws, 0) - coalesce(sectors.ws, 0) AS ws_gap,
       coalesce(totals.prop, 0) - coalesce(sectors.prop, 0) AS prop_gap, ws_gap + prop_gap AS jobs_gap
FROM totals
FULL JOIN sectors USING (year, area_type, area_id)
WHERE area_id IS NOT NULL
