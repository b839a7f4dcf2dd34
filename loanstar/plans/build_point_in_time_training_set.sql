-- uses: warehouse_tables
, versions AS (
  SELECT * FROM clean_loans WHERE loan_id <> '' AND loaded_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id, loaded_at ORDER BY filename DESC NULLS LAST,
    customer_id DESC NULLS LAST, branch_id DESC NULLS LAST, loan_product DESC NULLS LAST,
    disbursement_date DESC NULLS LAST, maturity_date DESC NULLS LAST, loan_amount DESC NULLS LAST,
    interest_rate DESC NULLS LAST, installment_amount DESC NULLS LAST, outstanding_balance DESC NULLS LAST,
    loan_status DESC NULLS LAST, days_past_due DESC NULLS LAST, amount_overdue DESC NULLS LAST,
    delinquency_start_date DESC NULLS LAST, default_flag DESC NULLS LAST) = 1
),
observed AS (
  SELECT *, CAST(disbursement_date + INTERVAL 6 MONTH AS DATE) AS label_date
  FROM versions QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at) = 1
),
borrowers AS (
  SELECT customer_id, CASE gender WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE 'Unknown' END AS gender,
    marital_status, employment_status, income_bracket, loaded_at
  FROM clean_customers WHERE customer_id <> '' AND loaded_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY filename DESC NULLS LAST, customer_name DESC NULLS LAST,
    CASE gender WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE 'Unknown' END DESC, dob DESC NULLS LAST, marital_status DESC NULLS LAST,
    employment_status DESC NULLS LAST, income_bracket DESC NULLS LAST, region DESC NULLS LAST, credit_score DESC NULLS LAST) = 1
),
branches AS (
  SELECT branch_id, region, branch_type, loaded_at FROM clean_branches WHERE branch_id <> '' AND loaded_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY branch_id, loaded_at ORDER BY filename DESC NULLS LAST, branch_name DESC NULLS LAST, region DESC NULLS LAST,
    country DESC NULLS LAST, manager_name DESC NULLS LAST, opened_date DESC NULLS LAST, branch_type DESC NULLS LAST) = 1
),
labels AS (
  SELECT loan_id, arg_max(coalesce(v.days_past_due, -1), v.loaded_at) AS days
  FROM versions v JOIN observed o USING (loan_id) WHERE v.loaded_at < o.label_date + INTERVAL 1 DAY GROUP BY loan_id
)
SELECT o.loan_id, o.loaded_at AS observed_at, o.label_date, o.customer_id, o.branch_id, o.loan_product, o.disbursement_date,
  o.loan_amount AS disbursed_amt, o.outstanding_balance AS outstanding_bal, o.interest_rate,
  c.gender, c.marital_status, c.employment_status, c.income_bracket, b.region, b.branch_type,
  CASE WHEN l.days >= 60 THEN 1 ELSE 0 END AS target_default
FROM observed o JOIN labels l USING (loan_id)
  ASOF LEFT JOIN borrowers c ON o.customer_id = c.customer_id AND o.loaded_at >= c.loaded_at
  ASOF LEFT JOIN branches b ON o.branch_id = b.branch_id AND o.loaded_at >= b.loaded_at
WHERE o.label_date < (SELECT CAST(max(loaded_at) AS DATE) FROM loan_records) AND o.loaded_at < o.label_date + INTERVAL 1 DAY
