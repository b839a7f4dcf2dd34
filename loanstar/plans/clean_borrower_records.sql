-- uses: warehouse_tables
SELECT customer_id, customer_name, gender, dob, marital_status, employment_status, income_bracket, region, credit_score
FROM clean_customers
