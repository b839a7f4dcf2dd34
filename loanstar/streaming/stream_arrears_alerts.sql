-- uses: warehouse_tables
, hits AS (SELECT loan_id, loaded_at, days_past_due FROM clean_loans WHERE days_past_due >= 60 AND loan_id <> ''),
firsts AS (SELECT loan_id, min(loaded_at) AS alert_loaded_at FROM hits GROUP BY loan_id)
SELECT f.loan_id, f.alert_loaded_at, max(h.days_past_due) AS days_past_due
FROM firsts f JOIN hits h ON h.loan_id = f.loan_id AND h.loaded_at = f.alert_loaded_at
GROUP BY f.loan_id, f.alert_loaded_at
