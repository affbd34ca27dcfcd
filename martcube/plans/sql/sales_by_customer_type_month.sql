-- uses warehouse views
SELECT c.customer_type, year(s.order_date)::INT AS year, month(s.order_date)::INT AS month, count(*) AS lines, CAST(sum(s.quantity) AS BIGINT) AS total_quantity, CAST(sum(s.line_total) AS DECIMAL(38, 2)) AS total_sales FROM w_sales s JOIN w_customer c USING (customer_code) GROUP BY ALL
