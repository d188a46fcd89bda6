WITH bands AS (
    SELECT state_fips, countyfips, year,
           list_max([bound FOR bound IN [0, 4, 19, 24, 44, 64, 74, 84] IF bound <= age]) AS low,
           CASE WHEN count(totalpopulation) = count(*) THEN sum(totalpopulation) END AS people
    FROM population_ages
    GROUP BY ALL
)
SELECT state_fips, countyfips, year,
       max(people) FILTER (low = 0) AS pop04, max(people) FILTER (low = 4) AS pop419,
       max(people) FILTER (low = 19) AS pop1924, max(people) FILTER (low = 24) AS pop2444,
       max(people) FILTER (low = 44) AS pop4464, max(people) FILTER (low = 64) AS pop6474,
       max(people) FILTER (low = 74) AS pop7484, max(people) FILTER (low = 84) AS pop84
FROM bands
GROUP BY ALL
