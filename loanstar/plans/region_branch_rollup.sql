-- uses: warehouse_tables
SELECT CAST(grouping(country) + grouping(region) + grouping(branch_name) AS INTEGER) AS level,
  country, region, branch_name,
  count(*) AS loan_rows,
  CAST(sum(outstanding_bal) AS DECIMAL(22,2)) AS outstanding
FROM mart
GROUP BY ROLLUP (country, region, branch_name)
