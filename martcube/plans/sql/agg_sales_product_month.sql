-- uses warehouse views
SELECT product_code, year(order_date)::INT AS year, month(order_date)::INT AS month, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_sales FROM w_sales GROUP BY ALL
