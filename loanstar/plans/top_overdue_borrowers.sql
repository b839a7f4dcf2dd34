-- uses: warehouse_tables
, per_borrower AS (
  SELECT dim_customer_id AS customer_id,
    CAST(coalesce(sum(amount_overdue), 0) AS DECIMAL(22,2)) AS overdue,
    count(*) AS loan_rows
  FROM mart GROUP BY dim_customer_id
),
ranked AS (
  SELECT CAST(rank() OVER (ORDER BY overdue DESC NULLS LAST) AS INTEGER) AS rank, customer_id, overdue, loan_rows
  FROM per_borrower
)
SELECT rank, customer_id, overdue, loan_rows FROM ranked WHERE rank <= 100
