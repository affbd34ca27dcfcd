-- Normalised child codes without a parent row, per relation; null children pass.
WITH rel AS (
    SELECT 'store.city_code' AS relation, upper(rtrim(city_code)) AS code, upper(rtrim(city_code)) IN (SELECT upper(rtrim(city_code)) FROM office WHERE city_code IS NOT NULL) AS ok FROM store
    UNION ALL SELECT 'customer_master.city_code', upper(rtrim(city_code)), upper(rtrim(city_code)) IN (SELECT upper(rtrim(city_code)) FROM office WHERE city_code IS NOT NULL) FROM customer_master
    UNION ALL SELECT 'stock.store_code', upper(rtrim(store_code)), upper(rtrim(store_code)) IN (SELECT upper(rtrim(store_code)) FROM store WHERE store_code IS NOT NULL) FROM stock
    UNION ALL SELECT 'stock.product_code', upper(rtrim(product_code)), upper(rtrim(product_code)) IN (SELECT upper(rtrim(item_code)) FROM product WHERE item_code IS NOT NULL) FROM stock
    UNION ALL SELECT 'order_line.order_code', upper(rtrim(order_code)), upper(rtrim(order_code)) IN (SELECT upper(rtrim(order_code)) FROM sales_order WHERE order_code IS NOT NULL) FROM order_line
    UNION ALL SELECT 'order_line.product_code', upper(rtrim(product_code)), upper(rtrim(product_code)) IN (SELECT upper(rtrim(item_code)) FROM product WHERE item_code IS NOT NULL) FROM order_line
    UNION ALL SELECT 'sales_order.customer_code', upper(rtrim(customer_code)), upper(rtrim(customer_code)) IN (SELECT upper(rtrim(cust_code)) FROM customer_master WHERE cust_code IS NOT NULL) FROM sales_order
    UNION ALL SELECT 'travel_customer.cust_code', upper(rtrim(cust_code)), upper(rtrim(cust_code)) IN (SELECT upper(rtrim(cust_code)) FROM customer_master WHERE cust_code IS NOT NULL) FROM travel_customer
    UNION ALL SELECT 'postal_customer.cust_code', upper(rtrim(cust_code)), upper(rtrim(cust_code)) IN (SELECT upper(rtrim(cust_code)) FROM customer_master WHERE cust_code IS NOT NULL) FROM postal_customer
)
SELECT relation, code AS missing_code, count(*) AS child_rows FROM rel WHERE code IS NOT NULL AND NOT ok GROUP BY ALL
