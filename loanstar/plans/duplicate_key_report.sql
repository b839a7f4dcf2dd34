-- Normalised keys on more than one staged row.
SELECT table_name, key_value, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(spellings AS BIGINT) AS spellings FROM (
SELECT 'loan_records' AS table_name, key_value, sum(n) AS row_count, count(*) AS distinct_rows, count(DISTINCT loan_id) AS spellings
FROM (SELECT trim(upper(loan_id)) AS key_value, loan_id, customer_id, branch_id, loan_product, disbursement_date, maturity_date, loan_amount, interest_rate, installment_amount, outstanding_balance, loan_status, days_past_due, amount_overdue, delinquency_start_date, default_flag, officer_note, filename, loaded_at, count(*) AS n FROM loan_records
      WHERE trim(upper(loan_id)) IS NOT NULL AND trim(upper(loan_id)) <> '' GROUP BY ALL)
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'borrower_records' AS table_name, key_value, sum(n) AS row_count, count(*) AS distinct_rows, count(DISTINCT customer_id) AS spellings
FROM (SELECT trim(upper(customer_id)) AS key_value, customer_id, customer_name, gender, dob, marital_status, employment_status, income_bracket, region, credit_score, filename, loaded_at, count(*) AS n FROM borrower_records
      WHERE trim(upper(customer_id)) IS NOT NULL AND trim(upper(customer_id)) <> '' GROUP BY ALL)
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'branch_records' AS table_name, key_value, sum(n) AS row_count, count(*) AS distinct_rows, count(DISTINCT branch_id) AS spellings
FROM (SELECT trim(upper(branch_id)) AS key_value, branch_id, branch_name, region, country, manager_name, opened_date, branch_type, filename, loaded_at, count(*) AS n FROM branch_records
      WHERE trim(upper(branch_id)) IS NOT NULL AND trim(upper(branch_id)) <> '' GROUP BY ALL)
GROUP BY key_value HAVING sum(n) > 1
)
