-- uses: warehouse_tables
SELECT fact_customer_id, dim_customer_id, fact_branch_id, dim_branch_id, loan_id, loan_product,
       disbursement_date, disbursed_amt, outstanding_bal, interest_rate, gender, marital_status,
       employment_status, income_bracket, region, branch_type, days_late, par_0, par_30, par_60,
       par_90, default_status AS target_default, disbursement_month, disbursement_year
FROM mart
WHERE disbursement_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-01'
  AND disbursement_date <= CAST(DATE '2025-11-30' - INTERVAL 6 MONTH AS DATE)
