WITH units AS (
    SELECT state_fips, concat(ui_acct_num, run) AS seasid, year,
           sum(coalesce(m1emp::BIGINT + m2emp + m3emp, 0)) AS months
    FROM payroll_quarters WHERE quarter BETWEEN 1 AND 4 AND cnty <> '900'
    GROUP BY ALL
), earlier AS (SELECT state_fips, seasid, year + 1 AS year, months AS had FROM units)
SELECT state_fips, year, count(*) - count(had) AS openings, count(*) - count(months) AS closings,
       sum(if(had IS NULL, months, 0)) / 12 AS opening_jobs,
       sum(if(months IS NULL, had, 0)) / 12 AS closing_jobs,
       sum(if(months > had, months - had, 0)) / 12 AS expansion_jobs,
       sum(if(months < had, had - months, 0)) / 12 AS contraction_jobs
FROM units
FULL JOIN earlier USING (state_fips, seasid, year)
GROUP BY ALL
HAVING count(had) > 0 AND count(months) > 0
