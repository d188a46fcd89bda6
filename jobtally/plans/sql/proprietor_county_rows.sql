WITH levels AS (
    SELECT year, code, min(lvl)::INT AS lvl
    FROM (
        SELECT year, unnest(range(1, 7)) AS lvl,
               unnest([naics1_code, sector_code, naics3_code, naics4_code, naics5_code, naics6_code]) AS code
        FROM industry_tree
    )
    GROUP BY ALL
)
SELECT vintage AS year, state_fips, county AS county_fips,
       if(industry_code = '00', '10', industry_code) AS naics,
       if(industry_code IN ('00', '10'), 0, levels.lvl) AS lvl,
       nestab AS prop, nrcptot AS inc, nestab_f AS f_prop, nrcptot_f AS f_inc
FROM proprietor_survey
LEFT JOIN levels ON levels.year = vintage AND levels.code = industry_code
