-- uses: payroll_area_cells, macro_annual_export
WITH prices AS (SELECT * FROM macro_annual_export WHERE series_id = 'MXPRICE' AND var = 'prices')
SELECT year, lvl, area_type, area_id, naics, wages / nullif(employment, 0) AS pay_per_job,
       own.value AS price_index, pay_per_job * base.value / nullif(own.value, 0) AS real_pay_per_job
FROM payroll_area_cells
LEFT JOIN prices AS own ON own.geo = area_id[:-4] || '000' AND year(own.obs_date) = year
LEFT JOIN prices AS base ON base.geo = area_id[:-4] || '000' AND year(base.obs_date) = 2017
WHERE lvl IN (0, 2)
