-- uses: payroll_area_cells
SELECT year, lvl, area_type, area_id, naics, employment AS ws,
       coalesce((employment - earlier) / nullif(earlier, 0), 0) AS ws_change
FROM (
    SELECT *, lag(employment) OVER (PARTITION BY lvl, area_type, area_id, naics ORDER BY year) AS earlier
    FROM payroll_area_cells
    WHERE lvl <= 3
)
