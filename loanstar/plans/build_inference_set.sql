-- uses: warehouse_tables
SELECT fact_customer_id, dim_customer_id, fact_branch_id, dim_branch_id, loan_id, loan_product,
       disbursement_date, disbursed_amt, outstanding_bal, interest_rate, gender, marital_status,
       employment_status, income_bracket, region, branch_type, disbursement_month, disbursement_year
FROM mart
WHERE disbursement_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
  AND default_status = 0
