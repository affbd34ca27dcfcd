-- uses warehouse views
-- uses quarantine views
, reads AS (SELECT 'office' AS t, count(*) AS n FROM office UNION ALL SELECT 'store', count(*) FROM store UNION ALL SELECT 'product', count(*) FROM product
  UNION ALL SELECT 'stock', count(*) FROM stock UNION ALL SELECT 'customer_master', count(*) FROM customer_master UNION ALL SELECT 'travel_customer', count(*) FROM travel_customer
  UNION ALL SELECT 'postal_customer', count(*) FROM postal_customer UNION ALL SELECT 'sales_order', count(*) FROM sales_order UNION ALL SELECT 'order_line', count(*) FROM order_line),
kept AS (SELECT 'office' AS t, count(*) AS n FROM w_city UNION ALL SELECT 'store', count(*) FROM k_store UNION ALL SELECT 'product', count(*) FROM k_product
  UNION ALL SELECT 'stock', count(*) FROM k_stock UNION ALL SELECT 'customer_master', count(*) FROM k_customer UNION ALL SELECT 'travel_customer', count(*) FROM k_travel
  UNION ALL SELECT 'postal_customer', count(*) FROM k_postal UNION ALL SELECT 'sales_order', count(*) FROM k_order UNION ALL SELECT 'order_line', count(*) FROM k_line),
rej AS (SELECT table_name AS t, count(*) AS n FROM q_all GROUP BY 1)
SELECT reads.t AS table_name, CAST(reads.n AS BIGINT) AS rows_read, CAST(kept.n AS BIGINT) AS rows_kept, CAST(coalesce(rej.n, 0) AS BIGINT) AS rows_rejected
FROM reads JOIN kept USING (t) LEFT JOIN rej USING (t)
