-- Staged branch opening dates that a strict clean rejects.
SELECT * FROM (
SELECT filename, loaded_at, branch_id AS raw_key, 'opened_date' AS column_name, opened_date AS raw_value,
  CASE WHEN regexp_matches(opened_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(opened_date, 1, 10) AS DATE) IS NULL THEN 'invalid_date' END AS reason
FROM branch_records
) WHERE reason IS NOT NULL
