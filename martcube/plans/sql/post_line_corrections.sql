-- uses warehouse views
, versions AS (SELECT order_code, product_code, recorded_at, quantity, unit_price FROM p_line
    QUALIFY row_number() OVER (PARTITION BY order_code, product_code, recorded_at ORDER BY quantity, unit_price) = 1),
steps AS (SELECT v.order_code, v.product_code, v.recorded_at, s.customer_code, s.store_code, s.order_date,
    v.quantity - lag(v.quantity) OVER line AS quantity_change,
    v.quantity * v.unit_price - lag(v.quantity * v.unit_price) OVER line AS sales_change
    FROM versions v JOIN w_sales s ON s.order_code = v.order_code AND s.product_code = v.product_code
    WINDOW line AS (PARTITION BY v.order_code, v.product_code ORDER BY v.recorded_at))
SELECT * REPLACE (CAST(quantity_change AS BIGINT) AS quantity_change, CAST(sales_change AS DECIMAL(38, 2)) AS sales_change)
FROM steps WHERE quantity_change IS NOT NULL
