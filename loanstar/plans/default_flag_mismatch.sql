-- uses: warehouse_tables
SELECT default_flag, CASE WHEN days_late >= 60 THEN 1 ELSE 0 END AS default_status,
  count(*) AS loan_rows,
  CAST(sum(outstanding_balance) AS DECIMAL(22,2)) AS balance
FROM fact
GROUP BY ALL
