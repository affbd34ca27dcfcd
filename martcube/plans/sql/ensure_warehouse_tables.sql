-- uses warehouse views
, counts AS (SELECT 'dim_date' AS t, count(*) AS n FROM (SELECT order_date FROM k_order UNION SELECT CAST(recorded_at AS DATE) FROM k_stock)
  UNION ALL SELECT 'dim_city', count(*) FROM w_city UNION ALL SELECT 'dim_store', count(*) FROM w_store UNION ALL SELECT 'dim_product', count(*) FROM w_product
  UNION ALL SELECT 'dim_customer', count(*) FROM w_customer UNION ALL SELECT 'fact_sales', count(*) FROM w_sales UNION ALL SELECT 'fact_inventory', count(*) FROM w_inventory),
created AS (SELECT unnest(['agg_sales_city_month', 'agg_sales_city_day', 'agg_sales_product_month', 'agg_inventory_city_product', 'agg_inventory_store_product', 'metadata_tables', 'metadata_columns']) AS t)
SELECT t AS table_name, false AS created, CAST(n AS BIGINT) AS row_count FROM counts UNION ALL SELECT t, true, CAST(0 AS BIGINT) FROM created
