-- uses: warehouse_tables
, versions AS (
  SELECT * FROM clean_loans WHERE loan_id <> ''
  QUALIFY row_number() OVER (PARTITION BY loan_id, loaded_at ORDER BY filename DESC,
    customer_id DESC NULLS LAST, branch_id DESC NULLS LAST, loan_product DESC NULLS LAST,
    disbursement_date DESC NULLS LAST, maturity_date DESC NULLS LAST, loan_amount DESC NULLS LAST,
    interest_rate DESC NULLS LAST, installment_amount DESC NULLS LAST, outstanding_balance DESC NULLS LAST,
    loan_status DESC NULLS LAST, days_past_due DESC NULLS LAST, amount_overdue DESC NULLS LAST,
    delinquency_start_date DESC NULLS LAST, default_flag DESC NULLS LAST) = 1
),
fields AS (
  SELECT loan_id, loaded_at, filename, unnest([
    {'name': 'customer_id', 'value': customer_id}, {'name': 'branch_id', 'value': branch_id},
    {'name': 'loan_product', 'value': loan_product}, {'name': 'disbursement_date', 'value': disbursement_date::VARCHAR},
    {'name': 'maturity_date', 'value': maturity_date::VARCHAR}, {'name': 'loan_amount', 'value': loan_amount::VARCHAR},
    {'name': 'interest_rate', 'value': interest_rate::VARCHAR}, {'name': 'installment_amount', 'value': installment_amount::VARCHAR},
    {'name': 'outstanding_balance', 'value': outstanding_balance::VARCHAR}, {'name': 'loan_status', 'value': loan_status},
    {'name': 'days_past_due', 'value': days_past_due::VARCHAR}, {'name': 'amount_overdue', 'value': amount_overdue::VARCHAR},
    {'name': 'delinquency_start_date', 'value': delinquency_start_date::VARCHAR}, {'name': 'default_flag', 'value': default_flag::VARCHAR}
  ], recursive := true)
  FROM versions
)
SELECT loan_id, loaded_at, name AS column_name, lag(value) OVER earlier AS old_value, value AS new_value, filename
FROM fields
WINDOW earlier AS (PARTITION BY loan_id, name ORDER BY loaded_at)
QUALIFY row_number() OVER earlier > 1 AND value IS DISTINCT FROM lag(value) OVER earlier
