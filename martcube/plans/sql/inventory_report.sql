-- uses warehouse views
SELECT ci.city_name AS city, i.store_code AS store, p.description AS product, CAST(sum(i.quantity) AS BIGINT) AS total_inventory FROM w_inventory i JOIN w_store st ON st.store_code = i.store_code JOIN w_city ci ON ci.city_code = st.city_code JOIN w_product p ON p.product_code = i.product_code GROUP BY ALL
