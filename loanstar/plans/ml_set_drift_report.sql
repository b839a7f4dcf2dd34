-- uses: warehouse_tables
, sets AS (
  SELECT *, disbursement_date <= DATE '2024-12-31' AS training FROM mart
  WHERE disbursement_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
     OR (disbursement_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' AND default_status = 0)
),
texts AS (
  SELECT training, unnest([
    {'feature': 'loan_product', 'value': loan_product}, {'feature': 'gender', 'value': gender},
    {'feature': 'marital_status', 'value': marital_status}, {'feature': 'employment_status', 'value': employment_status},
    {'feature': 'income_bracket', 'value': income_bracket}, {'feature': 'region', 'value': region},
    {'feature': 'branch_type', 'value': branch_type}], recursive := true)
  FROM sets
),
numbers AS (
  SELECT * FROM (SELECT training, unnest([
    {'feature': 'disbursed_amt', 'value': disbursed_amt::DOUBLE}, {'feature': 'outstanding_bal', 'value': outstanding_bal::DOUBLE},
    {'feature': 'interest_rate', 'value': interest_rate::DOUBLE}], recursive := true) FROM sets)
  WHERE value IS NOT NULL
),
text_counts AS (
  SELECT feature, value, count(*) FILTER (training) AS t, count(*) FILTER (NOT training) AS i FROM texts GROUP BY ALL
),
number_counts AS (
  SELECT feature, value, sum(count(*) FILTER (training)) OVER upto AS t, sum(count(*) FILTER (NOT training)) OVER upto AS i
  FROM numbers GROUP BY feature, value WINDOW upto AS (PARTITION BY feature ORDER BY value)
),
drifts AS (
  SELECT feature, sum(abs(t / all_t - i / all_i)) / 2 AS drift, any_value(all_t) AS t, any_value(all_i) AS i
  FROM (SELECT *, sum(t) OVER (PARTITION BY feature) AS all_t, sum(i) OVER (PARTITION BY feature) AS all_i FROM text_counts)
  GROUP BY feature
  UNION ALL
  SELECT feature, max(abs(t / all_t - i / all_i)), any_value(all_t), any_value(all_i)
  FROM (SELECT *, max(t) OVER (PARTITION BY feature) AS all_t, max(i) OVER (PARTITION BY feature) AS all_i FROM number_counts)
  GROUP BY feature
)
SELECT feature, CAST(coalesce(t, 0) AS BIGINT) AS training_rows, CAST(coalesce(i, 0) AS BIGINT) AS inference_rows,
       CASE WHEN t > 0 AND i > 0 THEN drift END AS drift
FROM (SELECT unnest(['loan_product', 'gender', 'marital_status', 'employment_status', 'income_bracket', 'region',
  'branch_type', 'disbursed_amt', 'outstanding_bal', 'interest_rate']) AS feature) LEFT JOIN drifts USING (feature)
