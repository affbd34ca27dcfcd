-- uses warehouse views
, priced AS (SELECT s.*, coalesce(
    (SELECT p.list_price FROM p_product p WHERE p.item_code = s.product_code AND CAST(p.recorded_at AS DATE) <= s.order_date ORDER BY p.recorded_at DESC, p.list_price LIMIT 1),
    (SELECT p.list_price FROM p_product p WHERE p.item_code = s.product_code ORDER BY p.recorded_at, p.list_price LIMIT 1)) AS list_price FROM w_sales s)
SELECT product_code, year(order_date)::INT AS year, month(order_date)::INT AS month, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_sales,
  CAST(sum(quantity * list_price) AS DECIMAL(38, 2)) AS list_sales, CAST(sum(quantity * list_price) - sum(line_total) AS DECIMAL(38, 2)) AS discount FROM priced GROUP BY ALL
