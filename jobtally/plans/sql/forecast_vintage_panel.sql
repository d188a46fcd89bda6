SELECT series_id, geo, obs_date, v['01'] AS v01, v['02'] AS v02, v['03'] AS v03, v['04'] AS v04,
       v['05'] AS v05, v['06'] AS v06, v['07'] AS v07, v['08'] AS v08, v['09'] AS v09, v['10'] AS v10,
       v['11'] AS v11, v['12'] AS v12, cardinality(v)::INT AS releases
FROM (
    SELECT series_id, geo, obs_date, map_from_entries(list(DISTINCT (vintage[6:], value))) AS v
    FROM series_points
    WHERE provider = 'forecast' AND regexp_full_match(vintage, '2024-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
