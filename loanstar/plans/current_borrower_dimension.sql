-- uses: warehouse_tables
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
SELECT sur_customer_id, customer_id, customer_name, gender, dob, marital_status, employment_status,
       income_bracket, region, credit_score, loaded_at
FROM current_borrowers
