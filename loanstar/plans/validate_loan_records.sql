-- Staged loan values that a strict clean rejects, one row per (row, column).
SELECT * FROM (
SELECT filename, loaded_at, loan_id AS raw_key, 'disbursement_date' AS column_name, disbursement_date AS raw_value,
  CASE WHEN regexp_matches(disbursement_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(disbursement_date, 1, 10) AS DATE) IS NULL THEN 'invalid_date' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'maturity_date' AS column_name, maturity_date AS raw_value,
  CASE WHEN regexp_matches(maturity_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(maturity_date, 1, 10) AS DATE) IS NULL THEN 'invalid_date' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'loan_amount' AS column_name, loan_amount AS raw_value,
  CASE WHEN loan_amount IS NULL OR TRY_CAST(trim(loan_amount) AS DECIMAL(12,2)) IS NOT NULL THEN NULL WHEN regexp_matches(loan_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'interest_rate' AS column_name, interest_rate AS raw_value,
  CASE WHEN interest_rate IS NULL OR TRY_CAST(trim(interest_rate) AS DECIMAL(5,2)) IS NOT NULL THEN NULL WHEN regexp_matches(interest_rate, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'installment_amount' AS column_name, installment_amount AS raw_value,
  CASE WHEN installment_amount IS NULL OR TRY_CAST(trim(installment_amount) AS DECIMAL(12,2)) IS NOT NULL THEN NULL WHEN regexp_matches(installment_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'outstanding_balance' AS column_name, outstanding_balance AS raw_value,
  CASE WHEN outstanding_balance IS NULL OR TRY_CAST(trim(outstanding_balance) AS DECIMAL(12,2)) IS NOT NULL THEN NULL WHEN regexp_matches(outstanding_balance, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'days_past_due' AS column_name, days_past_due AS raw_value,
  CASE WHEN days_past_due IS NULL OR TRY_CAST(trim(days_past_due) AS DECIMAL(6,2)) IS NOT NULL THEN NULL WHEN regexp_matches(days_past_due, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'amount_overdue' AS column_name, amount_overdue AS raw_value,
  CASE WHEN amount_overdue IS NULL OR TRY_CAST(trim(amount_overdue) AS DECIMAL(12,2)) IS NOT NULL THEN NULL WHEN regexp_matches(amount_overdue, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'delinquency_start_date' AS column_name, delinquency_start_date AS raw_value,
  CASE WHEN regexp_matches(delinquency_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(delinquency_start_date, 1, 10) AS DATE) IS NULL THEN 'invalid_date' END AS reason
FROM loan_records
UNION ALL
SELECT filename, loaded_at, loan_id AS raw_key, 'default_flag' AS column_name, default_flag AS raw_value,
  CASE WHEN default_flag IS NULL OR TRY_CAST(round_even(CASE WHEN lower(trim(default_flag)) = 'true' THEN 1.0 WHEN lower(trim(default_flag)) = 'false' THEN 0.0 ELSE TRY_CAST(trim(default_flag) AS DOUBLE) END, 0) AS INTEGER) IS NOT NULL THEN NULL WHEN (regexp_matches(default_flag, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR lower(trim(default_flag)) IN ('true', 'false')) THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM loan_records
) WHERE reason IS NOT NULL
