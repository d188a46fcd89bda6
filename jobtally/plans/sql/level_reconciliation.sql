-- uses: payroll_area_cells
SELECT year, lvl, area_type, sum(employment)::BIGINT AS employment, sum(wages)::BIGINT AS wages,
       max(largest_firm) AS largest_firm, sum(total_firms)::BIGINT AS total_firms
FROM payroll_area_cells
GROUP BY ALL
