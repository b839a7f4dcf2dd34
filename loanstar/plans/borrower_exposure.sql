-- uses: warehouse_tables
, per_borrower AS (
  SELECT dim_customer_id AS customer_id,
    count(*) AS loan_rows,
    CAST(coalesce(sum(outstanding_bal), 0) AS DECIMAL(22,2)) AS outstanding,
    max(days_late) AS max_days_late
  FROM mart GROUP BY dim_customer_id
)
SELECT customer_id, loan_rows, outstanding, max_days_late,
  CAST(outstanding AS DOUBLE) / (SELECT CAST(sum(outstanding_bal) AS DOUBLE) FROM mart) AS portfolio_share
FROM per_borrower
