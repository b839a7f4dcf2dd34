-- uses: warehouse_tables
, dues AS (
  SELECT installment_amount, days_past_due,
         unnest(generate_series(TIMESTAMP '2025-12-01', CAST(date_trunc('month', maturity_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS month
  FROM current_loans
  WHERE outstanding_balance > 0 AND installment_amount IS NOT NULL AND maturity_date IS NOT NULL
)
SELECT CAST(month AS DATE) AS month, count(*) AS loans, CAST(sum(installment_amount) AS DECIMAL(22,2)) AS expected,
       CAST(coalesce(sum(installment_amount) FILTER (days_past_due IS NULL OR days_past_due < 60), 0) AS DECIMAL(22,2)) AS expected_performing
FROM dues GROUP BY ALL
