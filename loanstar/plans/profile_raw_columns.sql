-- Column profile of the three staged tables.
SELECT 'loan_records' AS table_name, 'loan_id' AS column_name, count(*) AS row_count, count(*) - count(loan_id) AS null_count, CAST(count(*) FILTER (WHERE loan_id IS NOT NULL AND trim(loan_id) = '') AS BIGINT) AS blank_count, count(DISTINCT loan_id) AS distinct_count, CAST(max(length(loan_id)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id) = '') AS BIGINT) AS blank_count, count(DISTINCT customer_id) AS distinct_count, CAST(max(length(customer_id)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count(branch_id) AS null_count, CAST(count(*) FILTER (WHERE branch_id IS NOT NULL AND trim(branch_id) = '') AS BIGINT) AS blank_count, count(DISTINCT branch_id) AS distinct_count, CAST(max(length(branch_id)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'loan_product' AS column_name, count(*) AS row_count, count(*) - count(loan_product) AS null_count, CAST(count(*) FILTER (WHERE loan_product IS NOT NULL AND trim(loan_product) = '') AS BIGINT) AS blank_count, count(DISTINCT loan_product) AS distinct_count, CAST(max(length(loan_product)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'disbursement_date' AS column_name, count(*) AS row_count, count(*) - count(disbursement_date) AS null_count, CAST(count(*) FILTER (WHERE disbursement_date IS NOT NULL AND trim(disbursement_date) = '') AS BIGINT) AS blank_count, count(DISTINCT disbursement_date) AS distinct_count, CAST(max(length(disbursement_date)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'maturity_date' AS column_name, count(*) AS row_count, count(*) - count(maturity_date) AS null_count, CAST(count(*) FILTER (WHERE maturity_date IS NOT NULL AND trim(maturity_date) = '') AS BIGINT) AS blank_count, count(DISTINCT maturity_date) AS distinct_count, CAST(max(length(maturity_date)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'loan_amount' AS column_name, count(*) AS row_count, count(*) - count(loan_amount) AS null_count, CAST(count(*) FILTER (WHERE loan_amount IS NOT NULL AND trim(loan_amount) = '') AS BIGINT) AS blank_count, count(DISTINCT loan_amount) AS distinct_count, CAST(max(length(loan_amount)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'interest_rate' AS column_name, count(*) AS row_count, count(*) - count(interest_rate) AS null_count, CAST(count(*) FILTER (WHERE interest_rate IS NOT NULL AND trim(interest_rate) = '') AS BIGINT) AS blank_count, count(DISTINCT interest_rate) AS distinct_count, CAST(max(length(interest_rate)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'installment_amount' AS column_name, count(*) AS row_count, count(*) - count(installment_amount) AS null_count, CAST(count(*) FILTER (WHERE installment_amount IS NOT NULL AND trim(installment_amount) = '') AS BIGINT) AS blank_count, count(DISTINCT installment_amount) AS distinct_count, CAST(max(length(installment_amount)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'outstanding_balance' AS column_name, count(*) AS row_count, count(*) - count(outstanding_balance) AS null_count, CAST(count(*) FILTER (WHERE outstanding_balance IS NOT NULL AND trim(outstanding_balance) = '') AS BIGINT) AS blank_count, count(DISTINCT outstanding_balance) AS distinct_count, CAST(max(length(outstanding_balance)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'loan_status' AS column_name, count(*) AS row_count, count(*) - count(loan_status) AS null_count, CAST(count(*) FILTER (WHERE loan_status IS NOT NULL AND trim(loan_status) = '') AS BIGINT) AS blank_count, count(DISTINCT loan_status) AS distinct_count, CAST(max(length(loan_status)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'days_past_due' AS column_name, count(*) AS row_count, count(*) - count(days_past_due) AS null_count, CAST(count(*) FILTER (WHERE days_past_due IS NOT NULL AND trim(days_past_due) = '') AS BIGINT) AS blank_count, count(DISTINCT days_past_due) AS distinct_count, CAST(max(length(days_past_due)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'amount_overdue' AS column_name, count(*) AS row_count, count(*) - count(amount_overdue) AS null_count, CAST(count(*) FILTER (WHERE amount_overdue IS NOT NULL AND trim(amount_overdue) = '') AS BIGINT) AS blank_count, count(DISTINCT amount_overdue) AS distinct_count, CAST(max(length(amount_overdue)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'delinquency_start_date' AS column_name, count(*) AS row_count, count(*) - count(delinquency_start_date) AS null_count, CAST(count(*) FILTER (WHERE delinquency_start_date IS NOT NULL AND trim(delinquency_start_date) = '') AS BIGINT) AS blank_count, count(DISTINCT delinquency_start_date) AS distinct_count, CAST(max(length(delinquency_start_date)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'default_flag' AS column_name, count(*) AS row_count, count(*) - count(default_flag) AS null_count, CAST(count(*) FILTER (WHERE default_flag IS NOT NULL AND trim(default_flag) = '') AS BIGINT) AS blank_count, count(DISTINCT default_flag) AS distinct_count, CAST(max(length(default_flag)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'officer_note' AS column_name, count(*) AS row_count, count(*) - count(officer_note) AS null_count, CAST(count(*) FILTER (WHERE officer_note IS NOT NULL AND trim(officer_note) = '') AS BIGINT) AS blank_count, count(DISTINCT officer_note) AS distinct_count, CAST(max(length(officer_note)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'filename' AS column_name, count(*) AS row_count, count(*) - count(filename) AS null_count, CAST(count(*) FILTER (WHERE filename IS NOT NULL AND trim(filename) = '') AS BIGINT) AS blank_count, count(DISTINCT filename) AS distinct_count, CAST(max(length(filename)) AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'loan_records' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT loaded_at) AS distinct_count, CAST(NULL AS INTEGER) AS max_length FROM loan_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id) = '') AS BIGINT) AS blank_count, count(DISTINCT customer_id) AS distinct_count, CAST(max(length(customer_id)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'customer_name' AS column_name, count(*) AS row_count, count(*) - count(customer_name) AS null_count, CAST(count(*) FILTER (WHERE customer_name IS NOT NULL AND trim(customer_name) = '') AS BIGINT) AS blank_count, count(DISTINCT customer_name) AS distinct_count, CAST(max(length(customer_name)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) - count(gender) AS null_count, CAST(count(*) FILTER (WHERE gender IS NOT NULL AND trim(gender) = '') AS BIGINT) AS blank_count, count(DISTINCT gender) AS distinct_count, CAST(max(length(gender)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'dob' AS column_name, count(*) AS row_count, count(*) - count(dob) AS null_count, CAST(count(*) FILTER (WHERE dob IS NOT NULL AND trim(dob) = '') AS BIGINT) AS blank_count, count(DISTINCT dob) AS distinct_count, CAST(max(length(dob)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'marital_status' AS column_name, count(*) AS row_count, count(*) - count(marital_status) AS null_count, CAST(count(*) FILTER (WHERE marital_status IS NOT NULL AND trim(marital_status) = '') AS BIGINT) AS blank_count, count(DISTINCT marital_status) AS distinct_count, CAST(max(length(marital_status)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'employment_status' AS column_name, count(*) AS row_count, count(*) - count(employment_status) AS null_count, CAST(count(*) FILTER (WHERE employment_status IS NOT NULL AND trim(employment_status) = '') AS BIGINT) AS blank_count, count(DISTINCT employment_status) AS distinct_count, CAST(max(length(employment_status)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'income_bracket' AS column_name, count(*) AS row_count, count(*) - count(income_bracket) AS null_count, CAST(count(*) FILTER (WHERE income_bracket IS NOT NULL AND trim(income_bracket) = '') AS BIGINT) AS blank_count, count(DISTINCT income_bracket) AS distinct_count, CAST(max(length(income_bracket)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'region' AS column_name, count(*) AS row_count, count(*) - count(region) AS null_count, CAST(count(*) FILTER (WHERE region IS NOT NULL AND trim(region) = '') AS BIGINT) AS blank_count, count(DISTINCT region) AS distinct_count, CAST(max(length(region)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'credit_score' AS column_name, count(*) AS row_count, count(*) - count(credit_score) AS null_count, CAST(count(*) FILTER (WHERE credit_score IS NOT NULL AND trim(credit_score) = '') AS BIGINT) AS blank_count, count(DISTINCT credit_score) AS distinct_count, CAST(max(length(credit_score)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'filename' AS column_name, count(*) AS row_count, count(*) - count(filename) AS null_count, CAST(count(*) FILTER (WHERE filename IS NOT NULL AND trim(filename) = '') AS BIGINT) AS blank_count, count(DISTINCT filename) AS distinct_count, CAST(max(length(filename)) AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'borrower_records' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT loaded_at) AS distinct_count, CAST(NULL AS INTEGER) AS max_length FROM borrower_records
UNION ALL
SELECT 'branch_records' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count(branch_id) AS null_count, CAST(count(*) FILTER (WHERE branch_id IS NOT NULL AND trim(branch_id) = '') AS BIGINT) AS blank_count, count(DISTINCT branch_id) AS distinct_count, CAST(max(length(branch_id)) AS INTEGER) AS max_length FROM branch_records
UNION ALL
SELECT 'branch_records' AS table_name, 'branch_name' AS column_name, count(*) AS row_count, count(*) - count(branch_name) AS null_count, CAST(count(*) FILTER (WHERE branch_name IS NOT NULL AND trim(branch_name) = '') AS BIGINT) AS blank_count, count(DISTINCT branch_name) AS distinct_count, CAST(max(length(branch_name)) AS INTEGER) AS max_length FROM branch_records
UNION ALL
SELECT 'branch_records' AS table_name, 'region' AS column_name, count(*) AS row_count, count(*) - count(region) AS null_count, CAST(count(*) FILTER (WHERE region IS NOT NULL AND trim(region) = '') AS BIGINT) AS blank_count, count(DISTINCT region) AS distinct_count, CAST(max(length(region)) AS INTEGER) AS max_length FROM branch_records
UNION ALL
SELECT 'branch_records' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, CAST(count(*) FILTER (WHERE country IS NOT NULL AND trim(country) = '') AS BIGINT) AS blank_count, count(DISTINCT country) AS distinct_count, CAST(max(length(country)) AS INTEGER) AS max_length FROM branch_records
UNION ALL
SELECT 'branch_records' AS table_name, 'manager_name' AS column_name, count(*) AS row_count, count(*) - count(manager_name) AS null_count, CAST(count(*) FILTER (WHERE manager_name IS NOT NULL AND trim(manager_name) = '') AS BIGINT) AS blank_count, count(DISTINCT manager_name) AS distinct_count, CAST(max(length(manager_name)) AS INTEGER) AS max_length FROM branch_records
UNION ALL
SELECT 'branch_records' AS table_name, 'opened_date' AS column_name, count(*) AS row_count, count(*) - count(opened_date) AS null_count, CAST(count(*) FILTER (WHERE opened_date IS NOT NULL AND trim(opened_date) = '') AS BIGINT) AS blank_count, count(DISTINCT opened_date) AS distinct_count, CAST(max(length(opened_date)) AS INTEGER) AS max_length FROM branch_records
UNION ALL
SELECT 'branch_records' AS table_name, 'branch_type' AS column_name, count(*) AS row_count, count(*) - count(branch_type) AS null_count, CAST(count(*) FILTER (WHERE branch_type IS NOT NULL AND trim(branch_type) = '') AS BIGINT) AS blank_count, count(DISTINCT branch_type) AS distinct_count, CAST(max(length(branch_type)) AS INTEGER) AS max_length FROM branch_records
UNION ALL
SELECT 'branch_records' AS table_name, 'filename' AS column_name, count(*) AS row_count, count(*) - count(filename) AS null_count, CAST(count(*) FILTER (WHERE filename IS NOT NULL AND trim(filename) = '') AS BIGINT) AS blank_count, count(DISTINCT filename) AS distinct_count, CAST(max(length(filename)) AS INTEGER) AS max_length FROM branch_records
UNION ALL
SELECT 'branch_records' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT loaded_at) AS distinct_count, CAST(NULL AS INTEGER) AS max_length FROM branch_records
