-- uses warehouse views
, seg AS (SELECT customer_code, customer_name, customer_type,
  row_number() OVER (ORDER BY CASE customer_type WHEN 'postal' THEN 1 WHEN 'both' THEN 2 ELSE 3 END, customer_code) AS position
  FROM w_customer WHERE customer_type IN ('postal', 'both', 'travel')),
tot AS (SELECT count(*) AS n, greatest(1, CAST(ceil(count(*) / 100.0) AS BIGINT)) AS pages FROM seg)
SELECT CAST(position AS BIGINT) AS position, customer_code, customer_name, customer_type, CAST(tot.n AS BIGINT) AS total_rows, CAST(tot.pages AS BIGINT) AS total_pages
FROM seg, tot WHERE position > (least(2, tot.pages) - 1) * 100 AND position <= least(2, tot.pages) * 100
