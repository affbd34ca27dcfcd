-- uses warehouse views
-- uses quarantine views
SELECT table_name, coalesce(row_key, '') AS row_key, reason, CAST(recorded_at AS TIMESTAMP) AS recorded_at FROM q_all
