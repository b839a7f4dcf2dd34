-- Staged borrower values that a strict clean rejects.
SELECT * FROM (
SELECT filename, loaded_at, customer_id AS raw_key, 'dob' AS column_name, dob AS raw_value,
  CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(dob, 1, 10) AS DATE) IS NULL THEN 'invalid_date' END AS reason
FROM borrower_records
UNION ALL
SELECT filename, loaded_at, customer_id AS raw_key, 'credit_score' AS column_name, credit_score AS raw_value,
  CASE WHEN credit_score IS NULL OR TRY_CAST(round_even(CASE WHEN lower(trim(credit_score)) = 'true' THEN 1.0 WHEN lower(trim(credit_score)) = 'false' THEN 0.0 ELSE TRY_CAST(trim(credit_score) AS DOUBLE) END, 0) AS INTEGER) IS NOT NULL THEN NULL WHEN (regexp_matches(credit_score, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR lower(trim(credit_score)) IN ('true', 'false')) THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM borrower_records
) WHERE reason IS NOT NULL
