-- uses: payroll_area_cells, proprietor_nowcast
WITH self_employed AS (
    SELECT * FROM proprietor_nowcast WHERE prop + inc > 0 AND year IN (SELECT year FROM payroll_area_cells)
), joined AS (
    SELECT year, lvl, area_type, area_id, naics, coalesce(employment, 0) AS ws, coalesce(wages, 0) AS incws,
           coalesce(largest_firm, 0) AS largest_firm, coalesce(total_firms, 0) AS firmws,
           coalesce(prop, 0) AS prop, coalesce(inc, 0) AS incp, f_prop, f_inc
    FROM payroll_area_cells
    FULL JOIN self_employed USING (year, lvl, area_type, area_id, naics)
)
SELECT * EXCLUDE (f_prop, f_inc), ws + prop AS jobs, incws + incp AS inc, firmws + prop AS firms,
       f_prop, f_inc
FROM joined
