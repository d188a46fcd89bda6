-- uses: forecast_job_export, national_job_export
WITH areas AS (
    SELECT area_type, area_id, var[6:-len(area_id) - 3] AS ind, year, sum(value) AS jobs
    FROM forecast_job_export WHERE starts_with(var, 'jobs_')
    GROUP BY ALL HAVING sum(value) > 0
), nation AS (
    SELECT var[6:-4] AS ind, year(obs_date)::INT AS year, avg(value) AS national
    FROM national_job_export WHERE geo = 'us'
    GROUP BY ALL HAVING avg(value) > 0
), fits AS (
    SELECT area_type, area_id, ind, count(*)::INT AS training_years, avg(ln(national)) AS mx,
           avg(ln(jobs)) AS my, covar_pop(ln(jobs), ln(national)) / var_pop(ln(national)) AS slope
    FROM areas JOIN nation USING (ind, year)
    GROUP BY ALL HAVING count(*) >= 5 AND count(DISTINCT national) > 1
)
SELECT area_type, area_id, ind, year, training_years, exp(my + slope * (ln(national) - mx)) AS forecast_jobs
FROM fits JOIN nation USING (ind)
WHERE year > 2024
