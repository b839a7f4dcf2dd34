-- uses: warehouse_tables
SELECT CAST(year(maturity_date) AS INTEGER) AS year,
  count(*) AS loan_rows,
  CAST(coalesce(sum(outstanding_bal), 0) AS DECIMAL(22,2)) AS outstanding,
  count(*) FILTER (WHERE days_late >= 1) AS overdue_rows
FROM mart
GROUP BY ALL
