-- uses: warehouse_tables
SELECT loan_product,
  count(*) AS loan_rows,
  CAST(sum(disbursed_amt) AS DECIMAL(22,2)) AS disbursed,
  CAST(sum(outstanding_bal) AS DECIMAL(22,2)) AS outstanding,
  count(*) FILTER (WHERE default_status = 1) AS default_loans,
  avg(CAST(interest_rate AS DOUBLE)) AS mean_rate
FROM mart
GROUP BY loan_product
