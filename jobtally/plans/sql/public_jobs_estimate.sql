-- uses: public_area_cells, proprietor_area_cells
WITH figures AS (
    SELECT year, area_type, area_id, own_code, industry_code, employment AS ws, wages AS incws,
           withheld_counties > 0 AS withheld
    FROM public_area_cells WHERE area_type IN ('county', 'region')
    UNION ALL
    SELECT year, 'state', area_fips, own_code, industry_code, coalesce(annual_avg_emplvl, 0),
           coalesce(total_annual_wages, 0), disclosure_code IS NOT DISTINCT FROM 'N'
    FROM public_annual WHERE area_fips IN (SELECT area_id FROM area_bridge WHERE area_type = 'state')
), payroll AS (
    SELECT * FROM (
        SELECT year, area_type, area_id, ws, incws, withheld,
               if(own_code IN ('1', '2', '3'), '0' || own_code, industry_code) AS naics,
               CASE WHEN industry_code = '10' AND own_code = '0' THEN 0
                    WHEN industry_code = '10' AND own_code IN ('1', '2', '3') THEN 2
                    WHEN own_code <> '5' THEN NULL
                    WHEN (year, industry_code) IN (SELECT (year, sector_code) FROM industry_tree) THEN 2
                    WHEN (year, industry_code) IN (SELECT (year, naics3_code) FROM industry_tree) THEN 3 END AS lvl
        FROM figures
    ) WHERE lvl IS NOT NULL
), growth AS (
    SELECT year, lvl, area_type, area_id, naics,
           if(withheld OR lag(withheld) OVER series, 0, (ws - lag(ws) OVER series) / nullif(lag(ws) OVER series, 0))
               AS change
    FROM payroll WINDOW series AS (PARTITION BY lvl, area_type, area_id, naics ORDER BY year)
), moved AS (
    SELECT year, lvl, area_type, area_id, naics,
           prop * (1 + coalesce(change, 0)) AS prop, inc * (1 + coalesce(change, 0)) AS inc
    FROM (
        SELECT * REPLACE (year + 1 AS year) FROM proprietor_area_cells AS p
        WHERE naics <> '10' AND p.year = (SELECT max(year) FROM proprietor_area_cells WHERE naics <> '10')
    ) LEFT JOIN growth USING (year, lvl, area_type, area_id, naics)
), self_employed AS (
    SELECT year, lvl, area_type, area_id, naics, prop, inc FROM proprietor_area_cells
    UNION ALL
    SELECT * FROM moved
    UNION ALL
    SELECT year, 0, area_type, area_id, '10', sum(coalesce(prop, 0)), sum(coalesce(inc, 0))
    FROM moved ANTI JOIN (SELECT * FROM proprietor_area_cells WHERE lvl = 0) USING (year, area_type, area_id)
    WHERE lvl = 2 GROUP BY year, area_type, area_id
)
SELECT year, lvl, area_type, area_id, naics, coalesce(p.ws, 0) AS ws, coalesce(incws, 0) AS incws,
       coalesce(s.prop, 0) AS prop, coalesce(inc, 0) AS incp, coalesce(p.ws, 0) + coalesce(s.prop, 0) AS jobs,
       coalesce(withheld, false) AS withheld
FROM payroll AS p
FULL JOIN (
    SELECT * FROM self_employed WHERE area_id IS NOT NULL AND prop + inc > 0 AND year IN (SELECT year FROM payroll)
) AS s USING (year, lvl, area_type, area_id, naics)
