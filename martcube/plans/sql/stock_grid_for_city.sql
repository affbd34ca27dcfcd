-- uses warehouse views
, city AS (SELECT min(st.city_code) AS c FROM w_store st WHERE st.city_code IN (SELECT upper(rtrim(city_code)) FROM office))
SELECT st.store_code, p.product_code, DATE '2024-12-31' AS snapshot_date, i.quantity IS NOT NULL AS counted, CAST(coalesce(i.quantity, 0) AS INTEGER) AS quantity
FROM w_store st CROSS JOIN w_product p LEFT JOIN w_inventory i ON i.store_code = st.store_code AND i.product_code = p.product_code AND i.snapshot_date = DATE '2024-12-31'
WHERE st.city_code = (SELECT c FROM city)
