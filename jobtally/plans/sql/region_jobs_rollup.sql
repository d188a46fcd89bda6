-- uses: total_jobs_estimate
SELECT year, lvl, b.area_id, naics, sum(ws)::BIGINT AS ws, sum(incws)::BIGINT AS incws,
       sum(firmws)::BIGINT AS firmws, sum(prop) AS prop, sum(incp) AS incp, sum(jobs) AS jobs,
       sum(inc) AS inc, sum(firms) AS firms, max(largest_firm) AS largest_firm
FROM total_jobs_estimate AS j
JOIN area_bridge AS b ON b.state_fips || b.county_fips = j.area_id
WHERE j.area_type = 'county' AND b.area_type = 'region'
GROUP BY ALL
