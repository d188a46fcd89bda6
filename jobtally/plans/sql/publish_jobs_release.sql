-- uses: suppression_flags
SELECT year, f.area_id[:-4] AS state_fips, area_type, f.area_id[-3:] AS area_id,
       if(naics IN ('01', '02', '03'), naics[2], naics) AS ind_code, final_jobs AS jobs,
       '2024' AS vintage, 'v1' AS version
FROM suppression_flags AS f
WHERE year >= 2001
