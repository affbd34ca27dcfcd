-- Integrated layer and warehouse as plain SQL views over the nine raw source
-- tables, written independently of the DataFrame code so the two can be
-- compared.  Codes are upper case without trailing spaces; rows breaking a
-- column rule, superseded versions, later duplicates and orphans are left out.
n_office AS (SELECT upper(rtrim(city_code)) AS city_code, city_name, office_address, state, recorded_at FROM office),
n_store AS (SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(city_code)) AS city_code, phone, recorded_at FROM store),
n_product AS (SELECT upper(rtrim(item_code)) AS item_code, description, item_size, weight, list_price, recorded_at FROM product),
n_stock AS (SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(product_code)) AS product_code, quantity, recorded_at FROM stock),
n_customer AS (SELECT upper(rtrim(cust_code)) AS cust_code, customer_name, upper(rtrim(city_code)) AS city_code, first_order_date FROM customer_master),
n_travel AS (SELECT upper(rtrim(cust_code)) AS cust_code, tour_guide, recorded_at FROM travel_customer),
n_postal AS (SELECT upper(rtrim(cust_code)) AS cust_code, postal_address, recorded_at FROM postal_customer),
n_order AS (SELECT upper(rtrim(order_code)) AS order_code, order_date, upper(rtrim(customer_code)) AS customer_code FROM sales_order),
n_line AS (SELECT upper(rtrim(order_code)) AS order_code, upper(rtrim(product_code)) AS product_code, quantity, unit_price, recorded_at FROM order_line),
p_office AS (SELECT DISTINCT * FROM n_office WHERE city_code IS NOT NULL AND city_name IS NOT NULL AND office_address IS NOT NULL AND recorded_at IS NOT NULL
    AND length(city_code) <= 20 AND length(city_name) <= 200 AND length(office_address) <= 300 AND coalesce(length(state), 0) <= 100),
p_store AS (SELECT DISTINCT * FROM n_store WHERE store_code IS NOT NULL AND city_code IS NOT NULL AND recorded_at IS NOT NULL
    AND length(store_code) <= 20 AND length(city_code) <= 20 AND coalesce(length(phone), 0) <= 30),
p_product AS (SELECT DISTINCT * FROM n_product WHERE item_code IS NOT NULL AND description IS NOT NULL AND list_price IS NOT NULL AND recorded_at IS NOT NULL
    AND length(item_code) <= 20 AND length(description) <= 300 AND coalesce(length(item_size), 0) <= 50),
p_stock AS (SELECT DISTINCT * FROM n_stock WHERE store_code IS NOT NULL AND product_code IS NOT NULL AND quantity IS NOT NULL AND recorded_at IS NOT NULL
    AND length(store_code) <= 20 AND length(product_code) <= 20 AND quantity >= 0),
p_customer AS (SELECT DISTINCT * FROM n_customer WHERE cust_code IS NOT NULL AND customer_name IS NOT NULL AND city_code IS NOT NULL AND first_order_date IS NOT NULL
    AND length(cust_code) <= 20 AND length(customer_name) <= 200 AND length(city_code) <= 20),
p_travel AS (SELECT DISTINCT * FROM n_travel WHERE cust_code IS NOT NULL AND tour_guide IS NOT NULL AND recorded_at IS NOT NULL
    AND length(cust_code) <= 20 AND length(tour_guide) <= 200),
p_postal AS (SELECT DISTINCT * FROM n_postal WHERE cust_code IS NOT NULL AND postal_address IS NOT NULL AND recorded_at IS NOT NULL
    AND length(cust_code) <= 20 AND length(postal_address) <= 300),
p_order AS (SELECT DISTINCT * FROM n_order WHERE order_code IS NOT NULL AND order_date IS NOT NULL AND customer_code IS NOT NULL
    AND length(order_code) <= 20 AND length(customer_code) <= 20),
p_line AS (SELECT DISTINCT * FROM n_line WHERE order_code IS NOT NULL AND product_code IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND recorded_at IS NOT NULL
    AND length(order_code) <= 20 AND length(product_code) <= 20 AND quantity > 0 AND unit_price >= 0),
k_office AS (SELECT * FROM p_office QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY recorded_at DESC) = 1),
placeholder AS (SELECT DISTINCT city_code, city_code AS city_name, 'chua_cap_nhat' AS office_address, CAST(NULL AS VARCHAR) AS state
    FROM n_customer WHERE city_code IS NOT NULL AND city_code NOT IN (SELECT city_code FROM n_office WHERE city_code IS NOT NULL)),
w_city AS (SELECT city_code, city_name, state, office_address FROM k_office UNION ALL SELECT city_code, city_name, state, office_address FROM placeholder),
k_store AS (SELECT * FROM (SELECT * FROM p_store QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY recorded_at DESC) = 1)
    WHERE city_code IN (SELECT city_code FROM w_city)),
k_product AS (SELECT * FROM p_product QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY recorded_at DESC) = 1),
k_stock AS (SELECT * FROM (SELECT * FROM p_stock QUALIFY row_number() OVER (PARTITION BY store_code, product_code, CAST(recorded_at AS DATE) ORDER BY recorded_at DESC) = 1)
    WHERE store_code IN (SELECT store_code FROM k_store) AND product_code IN (SELECT item_code FROM k_product)),
k_customer AS (SELECT * FROM p_customer QUALIFY row_number() OVER (PARTITION BY cust_code ORDER BY customer_name, city_code, first_order_date) = 1),
k_order AS (SELECT * FROM (SELECT * FROM p_order QUALIFY row_number() OVER (PARTITION BY order_code ORDER BY order_date, customer_code) = 1)
    WHERE customer_code IN (SELECT cust_code FROM k_customer)),
k_line AS (SELECT * FROM (SELECT * FROM p_line QUALIFY row_number() OVER (PARTITION BY order_code, product_code ORDER BY recorded_at, quantity, unit_price) = 1)
    WHERE order_code IN (SELECT order_code FROM k_order) AND product_code IN (SELECT item_code FROM k_product)),
k_travel AS (SELECT * FROM (SELECT * FROM p_travel QUALIFY row_number() OVER (PARTITION BY cust_code ORDER BY recorded_at, tour_guide) = 1)
    WHERE cust_code IN (SELECT cust_code FROM k_customer)),
k_postal AS (SELECT * FROM (SELECT * FROM p_postal QUALIFY row_number() OVER (PARTITION BY cust_code ORDER BY recorded_at, postal_address) = 1)
    WHERE cust_code IN (SELECT cust_code FROM k_customer)),
w_store AS (SELECT store_code, city_code, phone FROM k_store),
w_product AS (SELECT item_code AS product_code, description, item_size AS size, weight, list_price FROM k_product),
w_customer AS (SELECT c.cust_code AS customer_code, c.customer_name, c.city_code, c.first_order_date,
    CASE WHEN t.cust_code IS NOT NULL AND p.cust_code IS NOT NULL THEN 'both' WHEN p.cust_code IS NOT NULL THEN 'postal'
         WHEN t.cust_code IS NOT NULL THEN 'travel' ELSE 'regular' END AS customer_type
    FROM k_customer c LEFT JOIN k_travel t ON t.cust_code = c.cust_code LEFT JOIN k_postal p ON p.cust_code = c.cust_code
    WHERE c.city_code IN (SELECT city_code FROM w_city)),
w_order_store AS (SELECT city_code, min(store_code) AS store_code FROM w_store GROUP BY city_code),
w_sales AS (SELECT l.order_code, l.product_code, o.customer_code, os.store_code, o.order_date,
    l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29, 2)) AS line_total
    FROM k_line l JOIN k_order o ON o.order_code = l.order_code JOIN w_customer c ON c.customer_code = o.customer_code
    LEFT JOIN w_order_store os ON os.city_code = c.city_code),
w_inventory AS (SELECT CAST(recorded_at AS DATE) AS snapshot_date, store_code, product_code, quantity FROM k_stock),
w_sales_store AS (SELECT s.*, year(s.order_date)::INT AS year, month(s.order_date)::INT AS month, day(s.order_date)::INT AS day,
    st.city_code AS store_city_code, ci.city_name AS store_city
    FROM w_sales s JOIN w_store st ON st.store_code = s.store_code JOIN w_city ci ON ci.city_code = st.city_code),
w_agg_inventory_store_product AS (SELECT store_code, product_code, CAST(sum(quantity) AS BIGINT) AS total_inventory FROM w_inventory GROUP BY ALL),
w_sales_by_city_day AS (SELECT year, month, day, store_city_code AS city_code, store_city AS city,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_sales,
    printf('%04d-%02d', year, month) AS period_month FROM w_sales_store GROUP BY year, month, day, store_city_code, store_city),
w_sales_by_product_day AS (SELECT year(s.order_date)::INT AS year, month(s.order_date)::INT AS month, day(s.order_date)::INT AS day,
    s.product_code, p.description AS product_description, CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
    CAST(sum(s.line_total) AS DECIMAL(38, 2)) AS total_sales, printf('%04d-%02d', year(s.order_date), month(s.order_date)) AS period_month
    FROM w_sales s JOIN w_product p ON p.product_code = s.product_code GROUP BY ALL),
w_inventory_by_day AS (SELECT year(i.snapshot_date)::INT AS year, month(i.snapshot_date)::INT AS month, day(i.snapshot_date)::INT AS day,
    st.city_code, ci.city_name AS city, i.store_code, i.product_code, CAST(i.quantity AS BIGINT) AS total_inventory
    FROM w_inventory i JOIN w_store st ON st.store_code = i.store_code JOIN w_city ci ON ci.city_code = st.city_code)
