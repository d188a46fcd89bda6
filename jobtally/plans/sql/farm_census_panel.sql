-- uses: farm_census_measures
WITH operators AS (SELECT * FROM farm_census_measures WHERE measure = 'prop'),
     workers AS (SELECT * FROM farm_census_measures WHERE measure = 'ws')
SELECT state_fips, county_code, year, coalesce(operators.amount, 0) AS prop,
       coalesce(workers.amount, 0) AS ws, prop + ws AS jobs
FROM (SELECT DISTINCT state_fips, county_code FROM operators)
JOIN (SELECT DISTINCT state_fips, year FROM operators) USING (state_fips)
LEFT JOIN operators USING (state_fips, county_code, year)
LEFT JOIN workers USING (state_fips, county_code, year)
