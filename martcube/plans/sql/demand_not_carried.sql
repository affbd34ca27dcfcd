-- uses warehouse views
SELECT c.city_code, s.product_code, count(DISTINCT s.customer_code) AS customers, CAST(sum(s.quantity) AS BIGINT) AS total_quantity, CAST(sum(s.line_total) AS DECIMAL(38, 2)) AS total_sales,
  (SELECT count(*) FROM w_agg_inventory_store_product a WHERE a.product_code = s.product_code) AS carrying_stores
FROM w_sales s JOIN w_customer c USING (customer_code)
WHERE (c.city_code, s.product_code) NOT IN (SELECT (st.city_code, a.product_code) FROM w_agg_inventory_store_product a JOIN w_store st USING (store_code))
GROUP BY c.city_code, s.product_code
