-- uses: warehouse_tables
, names AS (
  SELECT customer_id, customer_name FROM clean_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, filename DESC, customer_name DESC NULLS LAST) = 1
)
SELECT nullif(branch_id, '') AS branch_id,
       CAST(rank() OVER (PARTITION BY nullif(branch_id, '') ORDER BY amount_overdue DESC NULLS LAST) AS INTEGER) AS rank,
       loan_id, l.customer_id, customer_name, days_past_due, amount_overdue, outstanding_balance
FROM current_loans l LEFT JOIN names n ON n.customer_id = l.customer_id AND l.customer_id <> ''
WHERE days_past_due >= 1
