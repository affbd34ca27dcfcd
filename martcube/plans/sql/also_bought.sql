-- uses warehouse views
, held AS (SELECT product_code, count(*) AS orders FROM w_sales GROUP BY ALL),
shared AS (SELECT a.product_code, b.product_code AS companion_code, count(*) AS shared_orders
    FROM w_sales a JOIN w_sales b ON b.order_code = a.order_code AND b.product_code <> a.product_code GROUP BY ALL)
SELECT s.product_code, CAST(row_number() OVER best AS INT) AS rank, s.companion_code, s.shared_orders,
    s.shared_orders / p.orders AS confidence,
    s.shared_orders / p.orders / (c.orders / (SELECT count(DISTINCT order_code) FROM w_sales)) AS lift
FROM shared s JOIN held p ON p.product_code = s.product_code JOIN held c ON c.product_code = s.companion_code
WINDOW best AS (PARTITION BY s.product_code ORDER BY s.shared_orders DESC, c.orders, s.companion_code)
QUALIFY row_number() OVER best <= 5
