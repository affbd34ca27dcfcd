-- uses warehouse views
SELECT year, month, city, total_quantity, total_sales FROM (SELECT year, month, city, CAST(sum(total_quantity) AS BIGINT) AS total_quantity, CAST(sum(total_sales) AS DECIMAL(38, 2)) AS total_sales FROM w_sales_by_city_day GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_sales DESC, city) = 1
