SELECT 'office' AS table_name, CAST(count(*) AS BIGINT) AS rows_landed, 5 AS columns FROM office
UNION ALL SELECT 'store', count(*), 4 FROM store UNION ALL SELECT 'product', count(*), 6 FROM product
UNION ALL SELECT 'stock', count(*), 4 FROM stock UNION ALL SELECT 'customer_master', count(*), 4 FROM customer_master
UNION ALL SELECT 'travel_customer', count(*), 3 FROM travel_customer UNION ALL SELECT 'postal_customer', count(*), 3 FROM postal_customer
UNION ALL SELECT 'sales_order', count(*), 3 FROM sales_order UNION ALL SELECT 'order_line', count(*), 5 FROM order_line
