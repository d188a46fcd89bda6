WITH placed AS (
    SELECT * REPLACE (if(agg_level_desc = 'STATE', '000', county_code) AS county_code),
           try_cast(regexp_extract(replace(value, ',', ''), '^ *([-+]?[0-9.]+) *$', 1) AS DOUBLE) AS number
    FROM farm_census
), matched AS (
    SELECT *, 'prop' AS measure FROM placed
    WHERE short_desc LIKE '%PRIMARY OCCUPATION, FARMING%' AND class_desc LIKE '%ALL%'
      AND domain_desc LIKE '%TOTAL%' AND (year <> 2017 OR commodity_desc <> 'PRODUCERS')
      AND short_desc = CASE
          WHEN county_code <> '000' OR year NOT IN (2007, 2012, 2017, 2022) THEN short_desc
          WHEN year <= 2012 THEN 'OPERATORS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF OPERATORS'
          WHEN year = 2017 THEN 'PRODUCERS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS'
          ELSE 'PRODUCERS, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS' END
    UNION ALL
    SELECT *, 'ws' FROM placed
    WHERE (sector_desc, group_desc, commodity_desc, statisticcat_desc, domain_desc, unit_desc)
          = ('ECONOMICS', 'EXPENSES', 'LABOR', 'WORKERS', 'TOTAL', 'NUMBER')
      AND (class_desc LIKE '%GT 150%' OR class_desc LIKE '%GE 150%')
)
SELECT state_fips, county_code, year, measure, max(number) AS amount
FROM matched
WHERE county_code IS NOT NULL
GROUP BY ALL
