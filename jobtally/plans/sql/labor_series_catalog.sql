SELECT DISTINCT state_fips, county_fips, var,
       'LAUCN' || state_fips || county_fips || '000000000' || digit || 'A' AS series_id
FROM (SELECT *, unnest([3, 4, 5]) AS digit, unnest(['ur', 'unem', 'empl']) AS var FROM area_bridge)
WHERE county_fips <> '014'
