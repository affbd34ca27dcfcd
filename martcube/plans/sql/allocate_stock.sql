-- uses warehouse views
, latest AS (SELECT store_code, product_code, max(snapshot_date) AS counted_on, arg_max(quantity, snapshot_date) AS units FROM w_inventory GROUP BY ALL),
held AS (SELECT l.*, s.city_code, sum(units) OVER (PARTITION BY s.city_code, l.product_code ORDER BY l.store_code) AS upto
    FROM latest l JOIN w_store s ON s.store_code = l.store_code),
shelf AS (SELECT city_code, product_code, max(counted_on) AS counted_on, sum(units) AS total FROM held GROUP BY ALL),
asked AS (SELECT f.order_code, f.product_code, f.order_date, f.quantity, c.city_code, h.total,
    sum(f.quantity) OVER (PARTITION BY c.city_code, f.product_code ORDER BY f.order_date, f.order_code) AS upto
    FROM w_sales f JOIN w_customer c ON c.customer_code = f.customer_code
    JOIN shelf h ON h.city_code = c.city_code AND h.product_code = f.product_code WHERE f.order_date > h.counted_on)
SELECT a.order_code, a.product_code, s.store_code, a.city_code, a.order_date,
    CAST(least(a.upto, s.upto) - greatest(a.upto - a.quantity, s.upto - s.units) AS INT) AS quantity
FROM asked a JOIN held s ON s.city_code = a.city_code AND s.product_code = a.product_code
WHERE least(a.upto, s.upto) > greatest(a.upto - a.quantity, s.upto - s.units)
UNION ALL SELECT order_code, product_code, NULL, city_code, order_date, CAST(upto - greatest(upto - quantity, total) AS INT)
FROM asked WHERE upto > total
