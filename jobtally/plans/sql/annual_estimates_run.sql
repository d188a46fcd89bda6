-- uses: suppressed_totals, publish_jobs_release, forecast_job_export
SELECT 'firm_listing_build' AS stage, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM firm_listing_build
UNION ALL SELECT 'county_industry_build', count(*), min(year), max(year) FROM county_industry_build
UNION ALL SELECT 'payroll_area_cells', count(*), min(year), max(year) FROM payroll_area_cells
UNION ALL SELECT 'proprietor_area_cells', count(*), min(year), max(year) FROM proprietor_area_cells
UNION ALL SELECT 'total_jobs_estimate', count(*), min(year), max(year) FROM total_jobs_estimate
UNION ALL SELECT 'suppressed_totals', count(*), min(year), max(year) FROM suppressed_totals
UNION ALL SELECT 'publish_jobs_release', count(*), min(year), max(year) FROM publish_jobs_release
UNION ALL SELECT 'forecast_job_export', count(*), min(year), max(year) FROM forecast_job_export
