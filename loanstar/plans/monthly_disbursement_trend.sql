-- uses: warehouse_tables
, versions AS (SELECT * FROM clean_loans WHERE loan_id IS NOT NULL AND loan_id <> ''),
ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY loan_id) AS source_rows,
    row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, filename DESC,
      customer_id DESC NULLS LAST, branch_id DESC NULLS LAST, disbursement_date DESC NULLS LAST,
      loan_amount DESC NULLS LAST, outstanding_balance DESC NULLS LAST, days_past_due DESC NULLS LAST,
      default_flag DESC NULLS LAST) AS rn
  FROM versions
)
, latest AS (
  SELECT loan_id, customer_id, branch_id, disbursement_date, loan_amount, outstanding_balance,
         days_past_due, default_flag, loaded_at, source_rows
  FROM ranked WHERE rn = 1
)
, monthly AS (
  SELECT CAST(year(disbursement_date) AS INTEGER) AS year, CAST(month(disbursement_date) AS INTEGER) AS month,
    count(*) AS loans, CAST(coalesce(sum(loan_amount), 0) AS DECIMAL(22,2)) AS disbursed
  FROM latest WHERE disbursement_date IS NOT NULL GROUP BY ALL
)
SELECT year, month, loans, disbursed,
  CAST(sum(disbursed) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_disbursed
FROM monthly
