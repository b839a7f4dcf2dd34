-- uses: warehouse_tables
, owed AS (
  SELECT nullif(branch_id, '') AS branch, nullif(customer_id, '') AS borrower, coalesce(sum(outstanding_balance), 0) AS balance
  FROM current_loans GROUP BY ALL
),
placed AS (
  SELECT *, CASE WHEN borrower IS NOT NULL THEN
    row_number() OVER (PARTITION BY branch, borrower IS NULL ORDER BY balance DESC, borrower) END AS place
  FROM owed
)
SELECT branch AS branch_id, CAST(sum(balance) AS DECIMAL(22,2)) AS outstanding, count(borrower) AS borrowers,
       max(borrower) FILTER (place = 1) AS largest_borrower,
       CASE WHEN sum(balance) > 0 THEN coalesce(sum(balance) FILTER (place = 1), 0) / sum(balance) END AS top_1_share,
       CASE WHEN sum(balance) > 0 THEN coalesce(sum(balance) FILTER (place <= 10), 0) / sum(balance) END AS top_10_share
FROM placed GROUP BY branch
