-- uses: total_jobs_estimate
WITH cells AS (
    SELECT *, naics IN ('01', '02', '03') AS government FROM total_jobs_estimate WHERE area_id IS NOT NULL
), matched AS (
    SELECT cells.* REPLACE (if(government, '100', cells.naics) AS naics), ind
    FROM cells
    JOIN (SELECT DISTINCT naics, own_code, ind FROM series_catalog WHERE list_name = 'jobs') AS entry
      ON entry.naics = if(government, '10', cells.naics) AND ind IS NOT NULL
     AND entry.own_code = CASE WHEN lvl = 0 THEN '0' WHEN government THEN cells.naics[2] ELSE '5' END
), with_trade AS (
    SELECT * FROM matched
    UNION ALL
    SELECT * REPLACE ('200' AS naics, 'ttu' AS ind)
    FROM matched WHERE ind IN ('traderet', 'tradewh', 'transware', 'util')
)
SELECT year, area_type, area_id, measure || '_' || ind || '_c' || area_id AS var, naics, sum(amount) AS value
FROM (
    SELECT *, unnest(['jobs', 'ws', 'prop', 'inc', 'incws', 'incp']) AS measure,
           unnest([jobs, ws, prop, inc, incws, incp]) AS amount
    FROM with_trade
)
GROUP BY ALL
