-- Each rejected raw row with its reason, over the warehouse views: rule
-- breaks first (too_long, missing_value, bad_value), then later versions
-- (duplicate_key) and rows whose parent was not kept (orphan).  Equal copies
-- share a dense rank, so every raw copy is listed.
, r_office AS (SELECT 'office' AS table_name, city_code AS row_key, recorded_at,
    CASE WHEN length(city_code) > 20 OR length(city_name) > 200 OR length(office_address) > 300 OR length(state) > 100 THEN 'too_long'
         WHEN city_code IS NULL OR city_name IS NULL OR office_address IS NULL OR recorded_at IS NULL THEN 'missing_value' END AS reason FROM n_office),
r_store AS (SELECT *, CASE WHEN length(store_code) > 20 OR length(city_code) > 20 OR length(phone) > 30 THEN 'too_long'
         WHEN store_code IS NULL OR city_code IS NULL OR recorded_at IS NULL THEN 'missing_value' END AS rule FROM n_store),
q_store AS (SELECT 'store' AS table_name, store_code AS row_key, recorded_at, rule AS reason FROM r_store WHERE rule IS NOT NULL
    UNION ALL SELECT 'store', store_code, recorded_at, 'orphan' FROM (
        SELECT *, dense_rank() OVER (PARTITION BY store_code ORDER BY recorded_at DESC, city_code DESC, phone DESC NULLS LAST) AS dr
        FROM r_store WHERE rule IS NULL) WHERE dr = 1 AND city_code NOT IN (SELECT city_code FROM w_city)),
q_product AS (SELECT 'product' AS table_name, item_code AS row_key, recorded_at,
    CASE WHEN length(item_code) > 20 OR length(description) > 300 OR length(item_size) > 50 THEN 'too_long'
         WHEN item_code IS NULL OR description IS NULL OR list_price IS NULL OR recorded_at IS NULL THEN 'missing_value' END AS reason FROM n_product),
r_stock AS (SELECT *, CASE WHEN length(store_code) > 20 OR length(product_code) > 20 THEN 'too_long'
         WHEN store_code IS NULL OR product_code IS NULL OR quantity IS NULL OR recorded_at IS NULL THEN 'missing_value'
         WHEN quantity < 0 THEN 'bad_value' END AS rule FROM n_stock),
q_stock AS (SELECT 'stock' AS table_name, concat_ws('|', coalesce(store_code, ''), coalesce(product_code, ''), coalesce(strftime(CAST(recorded_at AS DATE), '%Y-%m-%d'), '')) AS row_key,
    recorded_at, reason FROM (
    SELECT *, rule AS reason FROM r_stock WHERE rule IS NOT NULL
    UNION ALL SELECT * EXCLUDE (dr), 'orphan' FROM (
        SELECT *, dense_rank() OVER (PARTITION BY store_code, product_code, CAST(recorded_at AS DATE) ORDER BY recorded_at DESC, quantity DESC) AS dr
        FROM r_stock WHERE rule IS NULL) WHERE dr = 1 AND (store_code NOT IN (SELECT store_code FROM k_store) OR product_code NOT IN (SELECT item_code FROM k_product)))),
r_customer AS (SELECT *, CASE WHEN length(cust_code) > 20 OR length(customer_name) > 200 OR length(city_code) > 20 THEN 'too_long'
         WHEN cust_code IS NULL OR customer_name IS NULL OR city_code IS NULL OR first_order_date IS NULL THEN 'missing_value' END AS rule FROM n_customer),
q_customer AS (SELECT 'customer_master' AS table_name, cust_code AS row_key, CAST(NULL AS TIMESTAMP) AS recorded_at, reason FROM (
    SELECT cust_code, rule AS reason FROM r_customer WHERE rule IS NOT NULL
    UNION ALL SELECT cust_code, 'duplicate_key' FROM (
        SELECT *, dense_rank() OVER (PARTITION BY cust_code ORDER BY customer_name, city_code, first_order_date) AS dr FROM r_customer WHERE rule IS NULL) WHERE dr > 1)),
r_travel AS (SELECT *, CASE WHEN length(cust_code) > 20 OR length(tour_guide) > 200 THEN 'too_long'
         WHEN cust_code IS NULL OR tour_guide IS NULL OR recorded_at IS NULL THEN 'missing_value' END AS rule FROM n_travel),
q_travel AS (SELECT 'travel_customer' AS table_name, cust_code AS row_key, recorded_at, reason FROM (
    SELECT cust_code, recorded_at, rule AS reason FROM r_travel WHERE rule IS NOT NULL
    UNION ALL SELECT cust_code, recorded_at, CASE WHEN dr > 1 THEN 'duplicate_key' ELSE 'orphan' END FROM (
        SELECT *, dense_rank() OVER (PARTITION BY cust_code ORDER BY recorded_at, tour_guide) AS dr FROM r_travel WHERE rule IS NULL)
    WHERE dr > 1 OR cust_code NOT IN (SELECT cust_code FROM k_customer))),
r_postal AS (SELECT *, CASE WHEN length(cust_code) > 20 OR length(postal_address) > 300 THEN 'too_long'
         WHEN cust_code IS NULL OR postal_address IS NULL OR recorded_at IS NULL THEN 'missing_value' END AS rule FROM n_postal),
q_postal AS (SELECT 'postal_customer' AS table_name, cust_code AS row_key, recorded_at, reason FROM (
    SELECT cust_code, recorded_at, rule AS reason FROM r_postal WHERE rule IS NOT NULL
    UNION ALL SELECT cust_code, recorded_at, CASE WHEN dr > 1 THEN 'duplicate_key' ELSE 'orphan' END FROM (
        SELECT *, dense_rank() OVER (PARTITION BY cust_code ORDER BY recorded_at, postal_address) AS dr FROM r_postal WHERE rule IS NULL)
    WHERE dr > 1 OR cust_code NOT IN (SELECT cust_code FROM k_customer))),
r_order AS (SELECT *, CASE WHEN length(order_code) > 20 OR length(customer_code) > 20 THEN 'too_long'
         WHEN order_code IS NULL OR order_date IS NULL OR customer_code IS NULL THEN 'missing_value' END AS rule FROM n_order),
q_order AS (SELECT 'sales_order' AS table_name, order_code AS row_key, CAST(NULL AS TIMESTAMP) AS recorded_at, reason FROM (
    SELECT order_code, rule AS reason FROM r_order WHERE rule IS NOT NULL
    UNION ALL SELECT order_code, CASE WHEN dr > 1 THEN 'duplicate_key' ELSE 'orphan' END FROM (
        SELECT *, dense_rank() OVER (PARTITION BY order_code ORDER BY order_date, customer_code) AS dr FROM r_order WHERE rule IS NULL)
    WHERE dr > 1 OR customer_code NOT IN (SELECT cust_code FROM k_customer))),
r_line AS (SELECT *, CASE WHEN length(order_code) > 20 OR length(product_code) > 20 THEN 'too_long'
         WHEN order_code IS NULL OR product_code IS NULL OR quantity IS NULL OR unit_price IS NULL OR recorded_at IS NULL THEN 'missing_value'
         WHEN quantity <= 0 OR unit_price < 0 THEN 'bad_value' END AS rule FROM n_line),
q_line AS (SELECT 'order_line' AS table_name, concat_ws('|', coalesce(order_code, ''), coalesce(product_code, '')) AS row_key, recorded_at, reason FROM (
    SELECT order_code, product_code, recorded_at, rule AS reason FROM r_line WHERE rule IS NOT NULL
    UNION ALL SELECT order_code, product_code, recorded_at, CASE WHEN dr > 1 THEN 'duplicate_key' ELSE 'orphan' END FROM (
        SELECT *, dense_rank() OVER (PARTITION BY order_code, product_code ORDER BY recorded_at, quantity, unit_price) AS dr FROM r_line WHERE rule IS NULL)
    WHERE dr > 1 OR order_code NOT IN (SELECT order_code FROM k_order) OR product_code NOT IN (SELECT item_code FROM k_product))),
q_all AS (SELECT * FROM r_office WHERE reason IS NOT NULL UNION ALL SELECT * FROM q_store UNION ALL SELECT * FROM q_product WHERE reason IS NOT NULL
    UNION ALL SELECT * FROM q_stock UNION ALL SELECT * FROM q_customer UNION ALL SELECT * FROM q_travel UNION ALL SELECT * FROM q_postal
    UNION ALL SELECT * FROM q_order UNION ALL SELECT * FROM q_line)
