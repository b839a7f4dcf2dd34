-- Exact row repetition per staged table.
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(row_count - distinct_rows AS BIGINT) AS surplus_rows FROM (
SELECT 'loan_records' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_records)) AS distinct_rows FROM loan_records
UNION ALL
SELECT 'borrower_records' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM borrower_records)) AS distinct_rows FROM borrower_records
UNION ALL
SELECT 'branch_records' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM branch_records)) AS distinct_rows FROM branch_records
)
