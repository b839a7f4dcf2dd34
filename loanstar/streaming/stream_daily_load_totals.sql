-- uses: warehouse_tables
SELECT CAST(loaded_at AS DATE) AS load_date,
  count(*) AS rows,
  count(DISTINCT CASE WHEN loan_id <> '' THEN loan_id END) AS loans,
  CAST(coalesce(sum(loan_amount), 0) AS DECIMAL(22,2)) AS disbursed
FROM clean_loans
GROUP BY ALL
