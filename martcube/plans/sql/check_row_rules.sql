-- Raw rows breaking each not-null, length and range rule (only rules with violations).
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'office' AS table_name, 'null_city_code' AS rule, count(*) FILTER (WHERE city_code IS NULL) AS violations FROM office
    UNION ALL SELECT 'office' AS table_name, 'null_city_name' AS rule, count(*) FILTER (WHERE city_name IS NULL) AS violations FROM office
    UNION ALL SELECT 'office' AS table_name, 'null_office_address' AS rule, count(*) FILTER (WHERE office_address IS NULL) AS violations FROM office
    UNION ALL SELECT 'office' AS table_name, 'null_recorded_at' AS rule, count(*) FILTER (WHERE recorded_at IS NULL) AS violations FROM office
    UNION ALL SELECT 'office', 'length_city_code', count(*) FILTER (WHERE length(upper(rtrim(city_code))) > 20) FROM office
    UNION ALL SELECT 'office', 'length_city_name', count(*) FILTER (WHERE length(city_name) > 200) FROM office
    UNION ALL SELECT 'office', 'length_office_address', count(*) FILTER (WHERE length(office_address) > 300) FROM office
    UNION ALL SELECT 'office', 'length_state', count(*) FILTER (WHERE length(state) > 100) FROM office
    UNION ALL SELECT 'store' AS table_name, 'null_store_code' AS rule, count(*) FILTER (WHERE store_code IS NULL) AS violations FROM store
    UNION ALL SELECT 'store' AS table_name, 'null_city_code' AS rule, count(*) FILTER (WHERE city_code IS NULL) AS violations FROM store
    UNION ALL SELECT 'store' AS table_name, 'null_recorded_at' AS rule, count(*) FILTER (WHERE recorded_at IS NULL) AS violations FROM store
    UNION ALL SELECT 'store', 'length_store_code', count(*) FILTER (WHERE length(upper(rtrim(store_code))) > 20) FROM store
    UNION ALL SELECT 'store', 'length_city_code', count(*) FILTER (WHERE length(upper(rtrim(city_code))) > 20) FROM store
    UNION ALL SELECT 'store', 'length_phone', count(*) FILTER (WHERE length(phone) > 30) FROM store
    UNION ALL SELECT 'product' AS table_name, 'null_item_code' AS rule, count(*) FILTER (WHERE item_code IS NULL) AS violations FROM product
    UNION ALL SELECT 'product' AS table_name, 'null_description' AS rule, count(*) FILTER (WHERE description IS NULL) AS violations FROM product
    UNION ALL SELECT 'product' AS table_name, 'null_list_price' AS rule, count(*) FILTER (WHERE list_price IS NULL) AS violations FROM product
    UNION ALL SELECT 'product' AS table_name, 'null_recorded_at' AS rule, count(*) FILTER (WHERE recorded_at IS NULL) AS violations FROM product
    UNION ALL SELECT 'product', 'length_item_code', count(*) FILTER (WHERE length(upper(rtrim(item_code))) > 20) FROM product
    UNION ALL SELECT 'product', 'length_description', count(*) FILTER (WHERE length(description) > 300) FROM product
    UNION ALL SELECT 'product', 'length_item_size', count(*) FILTER (WHERE length(item_size) > 50) FROM product
    UNION ALL SELECT 'stock' AS table_name, 'null_store_code' AS rule, count(*) FILTER (WHERE store_code IS NULL) AS violations FROM stock
    UNION ALL SELECT 'stock' AS table_name, 'null_product_code' AS rule, count(*) FILTER (WHERE product_code IS NULL) AS violations FROM stock
    UNION ALL SELECT 'stock' AS table_name, 'null_quantity' AS rule, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM stock
    UNION ALL SELECT 'stock' AS table_name, 'null_recorded_at' AS rule, count(*) FILTER (WHERE recorded_at IS NULL) AS violations FROM stock
    UNION ALL SELECT 'stock', 'length_store_code', count(*) FILTER (WHERE length(upper(rtrim(store_code))) > 20) FROM stock
    UNION ALL SELECT 'stock', 'length_product_code', count(*) FILTER (WHERE length(upper(rtrim(product_code))) > 20) FROM stock
    UNION ALL SELECT 'stock', 'stock_negative', count(*) FILTER (WHERE quantity < 0) FROM stock
    UNION ALL SELECT 'customer_master' AS table_name, 'null_cust_code' AS rule, count(*) FILTER (WHERE cust_code IS NULL) AS violations FROM customer_master
    UNION ALL SELECT 'customer_master' AS table_name, 'null_customer_name' AS rule, count(*) FILTER (WHERE customer_name IS NULL) AS violations FROM customer_master
    UNION ALL SELECT 'customer_master' AS table_name, 'null_city_code' AS rule, count(*) FILTER (WHERE city_code IS NULL) AS violations FROM customer_master
    UNION ALL SELECT 'customer_master' AS table_name, 'null_first_order_date' AS rule, count(*) FILTER (WHERE first_order_date IS NULL) AS violations FROM customer_master
    UNION ALL SELECT 'customer_master', 'length_cust_code', count(*) FILTER (WHERE length(upper(rtrim(cust_code))) > 20) FROM customer_master
    UNION ALL SELECT 'customer_master', 'length_customer_name', count(*) FILTER (WHERE length(customer_name) > 200) FROM customer_master
    UNION ALL SELECT 'customer_master', 'length_city_code', count(*) FILTER (WHERE length(upper(rtrim(city_code))) > 20) FROM customer_master
    UNION ALL SELECT 'travel_customer' AS table_name, 'null_cust_code' AS rule, count(*) FILTER (WHERE cust_code IS NULL) AS violations FROM travel_customer
    UNION ALL SELECT 'travel_customer' AS table_name, 'null_tour_guide' AS rule, count(*) FILTER (WHERE tour_guide IS NULL) AS violations FROM travel_customer
    UNION ALL SELECT 'travel_customer' AS table_name, 'null_recorded_at' AS rule, count(*) FILTER (WHERE recorded_at IS NULL) AS violations FROM travel_customer
    UNION ALL SELECT 'travel_customer', 'length_cust_code', count(*) FILTER (WHERE length(upper(rtrim(cust_code))) > 20) FROM travel_customer
    UNION ALL SELECT 'travel_customer', 'length_tour_guide', count(*) FILTER (WHERE length(tour_guide) > 200) FROM travel_customer
    UNION ALL SELECT 'postal_customer' AS table_name, 'null_cust_code' AS rule, count(*) FILTER (WHERE cust_code IS NULL) AS violations FROM postal_customer
    UNION ALL SELECT 'postal_customer' AS table_name, 'null_postal_address' AS rule, count(*) FILTER (WHERE postal_address IS NULL) AS violations FROM postal_customer
    UNION ALL SELECT 'postal_customer' AS table_name, 'null_recorded_at' AS rule, count(*) FILTER (WHERE recorded_at IS NULL) AS violations FROM postal_customer
    UNION ALL SELECT 'postal_customer', 'length_cust_code', count(*) FILTER (WHERE length(upper(rtrim(cust_code))) > 20) FROM postal_customer
    UNION ALL SELECT 'postal_customer', 'length_postal_address', count(*) FILTER (WHERE length(postal_address) > 300) FROM postal_customer
    UNION ALL SELECT 'sales_order' AS table_name, 'null_order_code' AS rule, count(*) FILTER (WHERE order_code IS NULL) AS violations FROM sales_order
    UNION ALL SELECT 'sales_order' AS table_name, 'null_order_date' AS rule, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM sales_order
    UNION ALL SELECT 'sales_order' AS table_name, 'null_customer_code' AS rule, count(*) FILTER (WHERE customer_code IS NULL) AS violations FROM sales_order
    UNION ALL SELECT 'sales_order', 'length_order_code', count(*) FILTER (WHERE length(upper(rtrim(order_code))) > 20) FROM sales_order
    UNION ALL SELECT 'sales_order', 'length_customer_code', count(*) FILTER (WHERE length(upper(rtrim(customer_code))) > 20) FROM sales_order
    UNION ALL SELECT 'order_line' AS table_name, 'null_order_code' AS rule, count(*) FILTER (WHERE order_code IS NULL) AS violations FROM order_line
    UNION ALL SELECT 'order_line' AS table_name, 'null_product_code' AS rule, count(*) FILTER (WHERE product_code IS NULL) AS violations FROM order_line
    UNION ALL SELECT 'order_line' AS table_name, 'null_quantity' AS rule, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM order_line
    UNION ALL SELECT 'order_line' AS table_name, 'null_unit_price' AS rule, count(*) FILTER (WHERE unit_price IS NULL) AS violations FROM order_line
    UNION ALL SELECT 'order_line' AS table_name, 'null_recorded_at' AS rule, count(*) FILTER (WHERE recorded_at IS NULL) AS violations FROM order_line
    UNION ALL SELECT 'order_line', 'length_order_code', count(*) FILTER (WHERE length(upper(rtrim(order_code))) > 20) FROM order_line
    UNION ALL SELECT 'order_line', 'length_product_code', count(*) FILTER (WHERE length(upper(rtrim(product_code))) > 20) FROM order_line
    UNION ALL SELECT 'order_line', 'quantity_not_positive', count(*) FILTER (WHERE quantity <= 0) FROM order_line
    UNION ALL SELECT 'order_line', 'price_negative', count(*) FILTER (WHERE unit_price < 0) FROM order_line
) WHERE violations > 0
