-- uses warehouse views
, cells AS (SELECT p.description AS product, ci.city_name AS city, sum(i.quantity) AS v FROM w_inventory i JOIN w_store st ON st.store_code = i.store_code JOIN w_city ci ON ci.city_code = st.city_code JOIN w_product p ON p.product_code = i.product_code GROUP BY ALL)
SELECT pr.product, c2.city, CAST(coalesce(cells.v, 0) AS BIGINT) AS total_inventory
FROM (SELECT DISTINCT product FROM cells) pr CROSS JOIN (SELECT DISTINCT city FROM cells) c2 LEFT JOIN cells ON cells.product = pr.product AND cells.city = c2.city
