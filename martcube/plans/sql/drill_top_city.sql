-- uses warehouse views
SELECT year, month, day, city, total_quantity, total_sales FROM (SELECT year, month, day, city, CAST(sum(total_quantity) AS BIGINT) AS total_quantity, CAST(sum(total_sales) AS DECIMAL(38, 2)) AS total_sales FROM w_sales_by_city_day WHERE year = 2024 AND month = 12 GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY year, month, day ORDER BY total_sales DESC, city) = 1
