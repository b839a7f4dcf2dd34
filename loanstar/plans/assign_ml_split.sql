-- uses: warehouse_tables
, labelled AS (
  SELECT default_status,
    CASE
      WHEN disbursement_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
           AND disbursement_date <= CAST(DATE '2025-11-30' - INTERVAL 6 MONTH AS DATE) THEN 'training'
      WHEN disbursement_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-01'
           AND disbursement_date <= CAST(DATE '2025-11-30' - INTERVAL 6 MONTH AS DATE) THEN 'testing'
      WHEN disbursement_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' AND default_status = 0 THEN 'inference'
      ELSE 'none'
    END AS split
  FROM mart
),
splits(split) AS (VALUES ('training'), ('testing'), ('inference'), ('none'))
SELECT s.split,
       CAST(count(l.split) AS BIGINT) AS row_count,
       CAST(coalesce(sum(l.default_status), 0) AS BIGINT) AS default_count
FROM splits s LEFT JOIN labelled l ON l.split = s.split
GROUP BY s.split
