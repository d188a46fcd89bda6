SELECT year, area_type, area_id, own_code, industry_code, sum(coalesce(annual_avg_emplvl, 0)) AS employment,
       sum(coalesce(total_annual_wages, 0)) AS wages, sum(coalesce(annual_avg_estabs, 0)) AS establishments,
       count(*) AS counties, count(*) FILTER (disclosure_code = 'N') AS withheld_counties
FROM public_annual
JOIN area_bridge ON area_fips = state_fips || county_fips
GROUP BY ALL
