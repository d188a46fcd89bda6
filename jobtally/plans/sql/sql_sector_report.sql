-- uses: payroll_area_cells
SELECT year, area_id, naics,
       (SELECT min(area_name) FROM area_bridge AS b WHERE b.area_type = 'state' AND b.area_id = c.area_id)
           AS area_name,
       employment, wages, wages / nullif(employment, 0) AS pay_per_job
FROM payroll_area_cells AS c
WHERE area_type = 'state' AND lvl = 2 AND NOT starts_with(naics, '0')
