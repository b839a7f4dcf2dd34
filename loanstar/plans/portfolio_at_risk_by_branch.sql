-- uses: warehouse_tables
, per_branch AS (
  SELECT dim_branch_id AS branch_id,
    count(*) AS loan_rows,
    CAST(sum(outstanding_bal) AS DECIMAL(22,2)) AS outstanding,
    CAST(coalesce(sum(CASE WHEN par_0 IS NOT NULL THEN outstanding_bal END), 0) AS DECIMAL(22,2)) AS bal_par_0,
    CAST(coalesce(sum(CASE WHEN par_30 IS NOT NULL THEN outstanding_bal END), 0) AS DECIMAL(22,2)) AS bal_par_30,
    CAST(coalesce(sum(CASE WHEN par_60 IS NOT NULL THEN outstanding_bal END), 0) AS DECIMAL(22,2)) AS bal_par_60,
    CAST(coalesce(sum(CASE WHEN par_90 IS NOT NULL THEN outstanding_bal END), 0) AS DECIMAL(22,2)) AS bal_par_90,
    count(*) FILTER (WHERE default_status = 1) AS default_loans
  FROM mart GROUP BY dim_branch_id
)
SELECT branch_id, loan_rows, outstanding, bal_par_0, bal_par_30, bal_par_60, bal_par_90,
  CAST(round(CAST(bal_par_30 + bal_par_60 + bal_par_90 AS DOUBLE) / NULLIF(CAST(outstanding AS DOUBLE), 0), 4) AS DECIMAL(18,4)) AS at_risk_ratio,
  default_loans
FROM per_branch
