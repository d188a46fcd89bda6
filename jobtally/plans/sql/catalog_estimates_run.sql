-- uses: clean_quarters, suppressed_totals, forecast_job_export, publish_jobs_release
SELECT name, year, kind, count(*) AS row_count, count(measure) AS filled, sum(measure) AS total
FROM (
    SELECT 'clean_quarters' AS name, 'view' AS kind, year, avg_emp AS measure FROM clean_quarters
    UNION ALL SELECT 'county_cells', 'view', year, employment FROM county_cells
    UNION ALL SELECT 'payroll_area_cells', 'view', year, employment FROM payroll_area_cells
    UNION ALL SELECT 'proprietor_county_rows', 'view', year, prop FROM proprietor_county_rows
    UNION ALL SELECT 'proprietor_area_cells', 'view', year, prop FROM proprietor_area_cells
    UNION ALL SELECT 'publish_jobs_release', 'view', year, jobs FROM publish_jobs_release
    UNION ALL SELECT 'firm_listing_build', 'table', year, avg_emp_annual FROM firm_listing_build
    UNION ALL SELECT 'county_industry_build', 'table', year, employment FROM county_industry_build
    UNION ALL SELECT 'total_jobs_estimate', 'table', year, jobs FROM total_jobs_estimate
    UNION ALL SELECT 'suppressed_totals', 'table', year, total_jobs FROM suppressed_totals
    UNION ALL SELECT 'forecast_job_export', 'table', year, value FROM forecast_job_export
)
GROUP BY ALL
