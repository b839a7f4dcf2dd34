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
, current_borrowers AS (
  SELECT * FROM (
    SELECT md5(customer_id) AS sur_customer_id, customer_id, customer_name,
      CASE gender WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE 'Unknown' END AS gender,
      dob, marital_status, employment_status, income_bracket, region, credit_score, loaded_at,
      row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, filename DESC,
        md5(customer_id) DESC NULLS LAST, customer_name DESC NULLS LAST,
        CASE gender WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE 'Unknown' END DESC NULLS LAST,
        dob DESC NULLS LAST, marital_status DESC NULLS LAST, employment_status DESC NULLS LAST,
        income_bracket DESC NULLS LAST, region DESC NULLS LAST, credit_score DESC NULLS LAST) AS rn
    FROM clean_customers
    WHERE customer_id IS NOT NULL AND customer_id <> ''
  ) WHERE rn = 1
)
, banded AS (
  SELECT l.days_past_due,
    CAST(floor((2025 - year(b.dob) - CASE WHEN (11 < month(b.dob)) OR (11 = month(b.dob) AND 30 < day(b.dob)) THEN 1 ELSE 0 END) / 10) * 10 AS INTEGER) AS band
  FROM latest l JOIN current_borrowers b ON l.customer_id = b.customer_id
)
SELECT band, count(*) AS loans,
  count(*) FILTER (WHERE days_past_due >= 60) AS default_loans,
  CAST(count(*) FILTER (WHERE days_past_due >= 60) AS DOUBLE) / count(*) AS default_rate
FROM banded GROUP BY band
