-- uses: warehouse_tables
SELECT 'staged' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM loan_records
UNION ALL SELECT 'fact', count(*) FROM fact
UNION ALL SELECT 'matched', count(*) FROM fact f
  WHERE EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = f.customer_id)
    AND EXISTS (SELECT 1 FROM dim_branches b WHERE b.branch_id = f.branch_id)
UNION ALL SELECT 'mart', count(*) FROM mart
