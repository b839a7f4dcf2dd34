-- uses: warehouse_tables
, entries AS (
  SELECT 'gender' AS dimension, gender AS value, default_status FROM mart
  UNION ALL SELECT 'marital_status', marital_status, default_status FROM mart
  UNION ALL SELECT 'employment_status', employment_status, default_status FROM mart
  UNION ALL SELECT 'income_bracket', income_bracket, default_status FROM mart
)
SELECT dimension, value,
  count(*) AS loan_rows,
  count(*) FILTER (WHERE default_status = 1) AS default_loans,
  CAST(count(*) FILTER (WHERE default_status = 1) AS DOUBLE) / count(*) AS default_rate
FROM entries
GROUP BY dimension, value
