-- uses: warehouse_tables
SELECT loan_id, customer_id, branch_id, disbursement_date, loan_amount, outstanding_balance, days_past_due, default_flag,
       loaded_at, count(*) OVER (PARTITION BY loan_id) AS source_rows
FROM clean_loans WHERE loan_id <> ''
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, filename DESC,
  customer_id DESC NULLS LAST, branch_id DESC NULLS LAST, loan_product DESC NULLS LAST,
  disbursement_date DESC NULLS LAST, maturity_date DESC NULLS LAST, loan_amount DESC NULLS LAST,
  interest_rate DESC NULLS LAST, installment_amount DESC NULLS LAST, outstanding_balance DESC NULLS LAST,
  loan_status DESC NULLS LAST, days_past_due DESC NULLS LAST, amount_overdue DESC NULLS LAST,
  delinquency_start_date DESC NULLS LAST, default_flag DESC NULLS LAST) = 1
