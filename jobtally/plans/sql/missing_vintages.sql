SELECT state_fips, year FROM source_files WHERE source = 'survey' AND year >= 2000
EXCEPT
SELECT state_fips, vintage FROM proprietor_survey
