-- uses: forecast_job_export, national_job_export, national_macro_export, macro_annual_export
-- uses: demographic_export, commuting_export
SELECT source, geo, var, year::INT AS year, value
FROM (
    SELECT 'forecast_job_export' AS source, area_id AS geo, var, year, value FROM forecast_job_export
    UNION ALL
    SELECT 'national_job_export', geo, var, year(obs_date), value FROM national_job_export
    UNION ALL
    SELECT 'national_macro_export', geo, var, year(obs_date), value FROM national_macro_export
    UNION ALL
    SELECT 'macro_annual_export', geo, var, year(obs_date), value FROM macro_annual_export
    UNION ALL
    SELECT 'demographic_export', state_fips || '000', name, year, value
    FROM (UNPIVOT demographic_export ON COLUMNS('^demo_'))
    UNION ALL
    SELECT 'commuting_export', state_fips || '000', name, year, value
    FROM (UNPIVOT commuting_export ON COLUMNS('^lehd_'))
)
WHERE value IS NOT NULL
