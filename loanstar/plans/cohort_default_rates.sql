-- uses: warehouse_tables
SELECT disbursement_month_rank, disbursement_year, disbursement_month,
  count(*) AS loan_rows,
  count(*) FILTER (WHERE default_status = 1) AS default_loans,
  CAST(count(*) FILTER (WHERE default_status = 1) AS DOUBLE) / count(*) AS default_rate,
  CAST(sum(disbursed_amt) AS DECIMAL(22,2)) AS disbursed
FROM mart
GROUP BY disbursement_month_rank, disbursement_year, disbursement_month
