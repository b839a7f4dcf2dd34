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
SELECT loan_id, customer_id, branch_id, disbursement_date, loan_amount, outstanding_balance,
       days_past_due, default_flag, loaded_at, CAST(source_rows AS BIGINT) AS source_rows
FROM ranked WHERE rn = 1
