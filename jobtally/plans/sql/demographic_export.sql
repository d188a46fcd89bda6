-- uses: population_age_bands, projection_splice, participation_rate
SELECT state_fips, year, pop04 AS demo_pop04, pop419 AS demo_pop419, pop1924 AS demo_pop1924,
       pop2444 AS demo_pop2444, pop4464 AS demo_pop4464, pop6474 AS demo_pop6474, pop7484 AS demo_pop7484,
       pop84 AS demo_pop84, births AS demo_births, deaths AS demo_deaths, netmig AS demo_netmig,
       hh AS demo_hh, hu AS demo_hu, poptot AS demo_poptot, lf AS demo_lf, cni16 AS demo_cni16,
       lfpr AS demo_lfpr
FROM population_age_bands
LEFT JOIN projection_splice USING (state_fips, countyfips, year)
LEFT JOIN participation_rate USING (state_fips, year)
WHERE countyfips = 0
