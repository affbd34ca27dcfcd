-- uses warehouse views
SELECT s.year, s.month, s.day, s.store_city AS city, p.description AS product, c.customer_name AS customer, CAST(sum(s.quantity) AS BIGINT) AS total_quantity, CAST(sum(s.line_total) AS DECIMAL(38, 2)) AS total_sales FROM w_sales_store s JOIN w_product p ON p.product_code = s.product_code JOIN w_customer c ON c.customer_code = s.customer_code
WHERE contains(lower(s.store_city), lower((SELECT ci.city_name FROM w_store st JOIN w_city ci USING (city_code) ORDER BY st.store_code LIMIT 1))) GROUP BY ALL
