-- uses warehouse views
SELECT year, month, day, CAST(sum(total_quantity) AS BIGINT) AS total_quantity, CAST(sum(total_sales) AS DECIMAL(38, 2)) AS total_sales FROM w_sales_by_city_day GROUP BY ALL
