SELECT series_id, CASE WHEN is_labour THEN series_id[6:-12] END AS area_id,
       CASE WHEN is_labour THEN ['ur', 'unem', 'empl'][series_id[-2]::INT - 2] END AS var,
       count(*) AS row_count
FROM (SELECT *, regexp_full_match(series_id, 'LAUCN[0-9]+0{9}[345]A') AS is_labour FROM series_points)
GROUP BY ALL
