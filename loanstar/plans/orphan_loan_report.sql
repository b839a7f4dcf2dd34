-- uses: warehouse_tables
, flagged AS (
  SELECT loan_id, customer_id, branch_id,
    EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = f.customer_id) AS has_customer,
    EXISTS (SELECT 1 FROM dim_branches b WHERE b.branch_id = f.branch_id) AS has_branch
  FROM fact f
)
SELECT loan_id, customer_id, branch_id,
  CASE WHEN NOT has_customer AND NOT has_branch THEN 'both' WHEN NOT has_customer THEN 'customer' ELSE 'branch' END AS missing
FROM flagged
WHERE NOT has_customer OR NOT has_branch
