-- uses: warehouse_tables
SELECT disbursement_year, disbursement_month,
  CASE WHEN days_late IS NULL THEN 'unknown' WHEN par_0 IS NOT NULL THEN 'par_0'
       WHEN par_30 IS NOT NULL THEN 'par_30' WHEN par_60 IS NOT NULL THEN 'par_60' ELSE 'par_90' END AS bucket,
  count(*) AS loan_rows,
  CAST(coalesce(sum(outstanding_bal), 0) AS DECIMAL(22,2)) AS balance
FROM mart
GROUP BY ALL
