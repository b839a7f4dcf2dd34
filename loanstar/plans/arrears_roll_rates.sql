-- uses: warehouse_tables
, versions AS (
  SELECT * FROM (
    SELECT loan_id, loaded_at, filename, days_past_due, outstanding_balance,
      row_number() OVER (PARTITION BY loan_id, loaded_at, filename
                         ORDER BY days_past_due DESC NULLS LAST, outstanding_balance DESC NULLS LAST) AS rn
    FROM clean_loans WHERE loan_id IS NOT NULL AND loan_id <> ''
  ) WHERE rn = 1
),
bucketed AS (
  SELECT loan_id, loaded_at, filename, outstanding_balance,
    CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due < 1 THEN 'par_0'
         WHEN days_past_due < 30 THEN 'par_30' WHEN days_past_due < 60 THEN 'par_60' ELSE 'par_90' END AS bucket
  FROM versions
),
pairs AS (
  SELECT lag(bucket) OVER (PARTITION BY loan_id ORDER BY loaded_at, filename) AS from_bucket,
         bucket AS to_bucket, outstanding_balance
  FROM bucketed
),
counts AS (
  SELECT from_bucket, to_bucket, count(*) AS transitions,
    CAST(coalesce(sum(outstanding_balance), 0) AS DECIMAL(22,2)) AS balance
  FROM pairs WHERE from_bucket IS NOT NULL GROUP BY ALL
)
SELECT from_bucket, to_bucket, transitions,
  CAST(transitions AS DOUBLE) / sum(transitions) OVER (PARTITION BY from_bucket) AS share, balance
FROM counts
