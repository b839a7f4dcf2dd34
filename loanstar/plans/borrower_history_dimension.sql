-- uses: warehouse_tables
, delivered AS (
  SELECT md5(customer_id) AS sur_customer_id, customer_id, customer_name,
    CASE gender WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE 'Unknown' END AS gender,
    dob, marital_status, employment_status, income_bracket, region, credit_score, filename, loaded_at
  FROM clean_customers WHERE customer_id <> ''
),
versions AS (
  SELECT * EXCLUDE (filename, loaded_at), loaded_at,
    hash(customer_name, gender, dob, marital_status, employment_status, income_bracket, region, credit_score) AS state
  FROM delivered
  QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY filename DESC,
    customer_name DESC NULLS LAST, gender DESC, dob DESC NULLS LAST, marital_status DESC NULLS LAST,
    employment_status DESC NULLS LAST, income_bracket DESC NULLS LAST, region DESC NULLS LAST, credit_score DESC NULLS LAST) = 1
),
starts AS (
  SELECT * FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (loaded_at, state), loaded_at AS valid_from,
       lead(loaded_at) OVER held AS valid_to, lead(loaded_at) OVER held IS NULL AS is_current
FROM starts WINDOW held AS (PARTITION BY customer_id ORDER BY loaded_at)
