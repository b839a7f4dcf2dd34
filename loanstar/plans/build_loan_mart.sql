-- uses: warehouse_tables
SELECT fact_customer_id, dim_customer_id, fact_branch_id, dim_branch_id, loan_id, customer_name, gender,
  marital_status, employment_status, income_bracket, branch_name, region, country, manager_name,
  branch_type, loan_product, disbursement_date, maturity_date, disbursed_amt, outstanding_bal,
  interest_rate, loan_status, days_late, par_0, par_30, par_60, par_90, amount_overdue,
  delinquency_start_date, default_status, portfolio_at_risk_ratio, disbursement_year,
  disbursement_month, disbursement_month_rank
FROM mart
