WITH numbered AS (
    SELECT *, row_number() OVER (whole ORDER BY obs_date) AS n, count(*) OVER whole AS size
    FROM (
        SELECT DISTINCT * FROM series_points WHERE provider = 'macro'
        QUALIFY rank() OVER (PARTITION BY series_id, geo ORDER BY vintage DESC) = 1
    )
    WINDOW whole AS (PARTITION BY series_id, geo)
), known AS (SELECT * FROM numbered WHERE value IS NOT NULL)
SELECT p.series_id, p.geo, p.obs_date, p.value,
       CASE WHEN coalesce(b.n, p.size + 1) - coalesce(a.n, 0) - 1 > 24 THEN NULL
            WHEN a.n < b.n THEN a.value + (b.value - a.value) * (p.n - a.n) / (b.n - a.n)
            ELSE coalesce(a.value, b.value) END AS interpolated,
       coalesce(interpolated, a.value, b.value) AS filled
FROM numbered AS p
ASOF LEFT JOIN known AS a ON a.series_id = p.series_id AND a.geo = p.geo AND p.n >= a.n
ASOF LEFT JOIN known AS b ON b.series_id = p.series_id AND b.geo = p.geo AND p.n <= b.n
