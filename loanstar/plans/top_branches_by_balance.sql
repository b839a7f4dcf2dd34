-- uses: warehouse_tables
, per_branch AS (
  SELECT dim_branch_id AS branch_id, CAST(sum(outstanding_bal) AS DECIMAL(22,2)) AS outstanding
  FROM mart GROUP BY dim_branch_id
),
ranked AS (
  SELECT CAST(rank() OVER (ORDER BY outstanding DESC NULLS LAST) AS INTEGER) AS rank, branch_id, outstanding
  FROM per_branch
)
SELECT rank, branch_id, outstanding FROM ranked WHERE rank <= 10
