WITH national AS (
    SELECT series_id, year(obs_date)::INT AS year, avg(value) AS rate
    FROM (
        SELECT DISTINCT * FROM series_points WHERE geo = 'us'
        QUALIFY rank() OVER (PARTITION BY series_id ORDER BY vintage DESC) = 1
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
), counties AS (
    SELECT state_fips, countyfips, age_group_id, sex,
           sum(laborforce) / nullif(sum(cni_pop_16pl), 0) AS base_rate
    FROM county_measures
    WHERE dataset = 'labor_force' AND year = 2024 AND laborforce + cni_pop_16pl IS NOT NULL
    GROUP BY ALL
)
SELECT state_fips, countyfips, age_group_id, sex, ahead.year, base_rate,
       CASE WHEN base_rate IS NOT NULL AND base.rate <> 0
            THEN least(1, base_rate * ahead.rate / base.rate) END AS lfpr
FROM counties
JOIN national AS ahead ON ahead.series_id = 'PR' || sex || age_group_id AND ahead.year > 2024
LEFT JOIN national AS base ON base.series_id = ahead.series_id AND base.year = 2024
