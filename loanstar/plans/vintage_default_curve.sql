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
  SELECT disbursement_date, days_past_due, delinquency_start_date FROM ranked
  WHERE rn = 1 AND disbursement_date IS NOT NULL AND disbursement_date <= DATE '2025-11-30'
),
-- whole months from d2 to d1 as Spark's floor(months_between(d1, d2)) counts them
marked AS (
  SELECT CAST(year(disbursement_date) AS INTEGER) AS vintage,
    (year(DATE '2025-11-30') - year(disbursement_date)) * 12 + month(DATE '2025-11-30') - month(disbursement_date)
      - CASE WHEN day(DATE '2025-11-30') < day(disbursement_date)
              AND NOT (DATE '2025-11-30' = last_day(DATE '2025-11-30') AND disbursement_date = last_day(disbursement_date))
             THEN 1 ELSE 0 END AS age,
    CASE WHEN days_past_due >= 60 THEN greatest(0,
      (year(d) - year(disbursement_date)) * 12 + month(d) - month(disbursement_date)
      - CASE WHEN day(d) < day(disbursement_date) AND NOT (d = last_day(d) AND disbursement_date = last_day(disbursement_date))
             THEN 1 ELSE 0 END) END AS default_month
  FROM (SELECT *, least(coalesce(CAST(delinquency_start_date + INTERVAL 60 DAY AS DATE), DATE '2025-11-30'), DATE '2025-11-30') AS d FROM latest)
),
sizes AS (SELECT vintage, count(*) AS loans, max(age) AS max_month FROM marked GROUP BY vintage),
defaults AS (SELECT vintage, default_month, count(*) AS new_defaults FROM marked WHERE default_month IS NOT NULL GROUP BY ALL),
months AS (SELECT vintage, loans, unnest(range(0, max_month + 1)) AS months_on_book FROM sizes),
curve AS (
  SELECT m.vintage, CAST(m.months_on_book AS INTEGER) AS months_on_book, m.loans, coalesce(d.new_defaults, 0) AS new_defaults
  FROM months m LEFT JOIN defaults d ON d.vintage = m.vintage AND d.default_month = m.months_on_book
)
SELECT vintage, months_on_book, loans,
  CAST(sum(new_defaults) OVER w AS BIGINT) AS defaulted,
  CAST(sum(new_defaults) OVER w AS DOUBLE) / loans AS cumulative_default_rate
FROM curve
WINDOW w AS (PARTITION BY vintage ORDER BY months_on_book ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
