-- uses: warehouse_tables
SELECT loan_id, fact_customer_id, dim_branch_id, disbursement_date, outstanding_bal, days_late,
  CASE WHEN outstanding_bal IS NULL OR outstanding_bal = 0 THEN NULL
       WHEN days_late >= 1 THEN CAST(1 AS DECIMAL(18,4))
       ELSE CAST(0 AS DECIMAL(18,4)) END AS portfolio_at_risk_ratio
FROM mart
