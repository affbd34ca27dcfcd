-- uses warehouse views
SELECT c.city_code, year(s.order_date)::INT AS year, month(s.order_date)::INT AS month, ci.city_name AS city, count(*) AS lines,
  CAST(sum(s.quantity) AS BIGINT) AS total_quantity, CAST(sum(s.line_total) AS DECIMAL(38, 2)) AS total_sales
FROM w_sales s JOIN w_customer c USING (customer_code) JOIN w_city ci ON ci.city_code = c.city_code WHERE s.store_code IS NULL GROUP BY ALL
