-- uses warehouse views
, s AS (SELECT * FROM w_sales_store), p AS (SELECT * FROM w_sales)
SELECT 'agg_sales_city_month' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT store_city_code, year, month FROM s)) AS BIGINT) AS row_count,
  CAST((SELECT sum(quantity) FROM s) AS BIGINT) AS total_quantity, CAST((SELECT sum(line_total) FROM s) AS DECIMAL(38, 2)) AS total_sales, CAST(NULL AS BIGINT) AS total_inventory
UNION ALL SELECT 'agg_sales_city_day', (SELECT count(*) FROM (SELECT DISTINCT store_city_code, year, month, day FROM s)), (SELECT sum(quantity) FROM s), (SELECT sum(line_total) FROM s), NULL
UNION ALL SELECT 'agg_sales_product_month', (SELECT count(*) FROM (SELECT DISTINCT product_code, year(order_date), month(order_date) FROM p)), (SELECT sum(quantity) FROM p), (SELECT sum(line_total) FROM p), NULL
UNION ALL SELECT 'agg_inventory_store_product', (SELECT count(*) FROM w_agg_inventory_store_product), NULL, NULL, (SELECT sum(total_inventory) FROM w_agg_inventory_store_product)
UNION ALL SELECT 'agg_inventory_city_product', (SELECT count(*) FROM (SELECT DISTINCT st.city_code, a.product_code FROM w_agg_inventory_store_product a JOIN w_store st USING (store_code))), NULL, NULL, (SELECT sum(total_inventory) FROM w_agg_inventory_store_product)
