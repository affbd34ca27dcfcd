-- uses warehouse views
-- uses quarantine views
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM q_all GROUP BY ALL
