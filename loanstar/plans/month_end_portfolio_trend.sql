-- uses: warehouse_tables
, months AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS month
  FROM loan_records
),
states AS (
  SELECT m.month, l.* FROM months m JOIN clean_loans l ON l.loaded_at < m.month + INTERVAL 1 MONTH AND l.loan_id <> ''
  QUALIFY row_number() OVER (PARTITION BY m.month, loan_id ORDER BY loaded_at DESC, filename DESC,
    customer_id DESC NULLS LAST, branch_id DESC NULLS LAST, loan_product DESC NULLS LAST,
    disbursement_date DESC NULLS LAST, maturity_date DESC NULLS LAST, loan_amount DESC NULLS LAST,
    interest_rate DESC NULLS LAST, installment_amount DESC NULLS LAST, outstanding_balance DESC NULLS LAST,
    loan_status DESC NULLS LAST, days_past_due DESC NULLS LAST) = 1
)
SELECT last_day(CAST(months.month AS DATE)) AS month_end, count(loan_id) AS loans,
       CAST(coalesce(sum(outstanding_balance), 0) AS DECIMAL(22,2)) AS outstanding,
       CAST(coalesce(sum(outstanding_balance) FILTER (days_past_due >= 1), 0) AS DECIMAL(22,2)) AS at_risk,
       count(*) FILTER (days_past_due >= 60) AS default_loans,
       CASE WHEN sum(outstanding_balance) <> 0
         THEN coalesce(sum(outstanding_balance) FILTER (days_past_due >= 1), 0) / sum(outstanding_balance) END AS at_risk_ratio
FROM months LEFT JOIN states USING (month) GROUP BY months.month
