-- uses: warehouse_tables
, grouped AS (
  SELECT dim_branch_id AS branch_id, loan_product, count(*) AS loan_rows
  FROM mart GROUP BY dim_branch_id, loan_product
)
SELECT branch_id, loan_product, loan_rows,
  CAST(loan_rows AS DOUBLE) / sum(loan_rows) OVER (PARTITION BY branch_id) AS share
FROM grouped
