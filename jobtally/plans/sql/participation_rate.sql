SELECT state_fips, year, CASE WHEN count(laborforce) = count(*) THEN sum(laborforce) END AS lf,
       CASE WHEN count(cni_pop_16pl) = count(*) THEN sum(cni_pop_16pl) END AS cni16,
       lf / nullif(cni16, 0) AS lfpr
FROM county_measures
WHERE dataset = 'labor_force'
GROUP BY state_fips, year
