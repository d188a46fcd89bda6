WITH history AS (
    SELECT state_fips, countyfips, year, false AS projected, max(births) AS births, max(deaths) AS deaths,
           max(netmigration) AS netmig, max(households) AS hh, max(totalhousingunits) AS hu,
           max(totalpopulation) AS poptot
    FROM county_measures WHERE dataset = 'profile'
    GROUP BY ALL
), all_households AS (
    SELECT * FROM county_measures WHERE dataset = 'household' AND age_group_id = 0 AND household_type_id = 0
), projections AS (
    SELECT state_fips, countyfips, year, true, max(c.births), max(c.deaths), max(c.netmig),
           max(h.total_households), NULL, max(c.estimate)
    FROM county_measures AS c
    LEFT JOIN all_households AS h USING (state_fips, countyfips, year)
    WHERE c.dataset = 'component' AND c.datatype = 'Projection'
    GROUP BY ALL
)
SELECT * FROM history
UNION ALL
SELECT * FROM projections ANTI JOIN history USING (state_fips, countyfips, year)
