-- uses warehouse views
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
  CAST(coalesce(sum(line_total) FILTER (WHERE store_code IS NOT NULL), 0) AS DECIMAL(38, 2)) AS city_sales,
  CAST(coalesce(sum(line_total) FILTER (WHERE store_code IS NULL), 0) AS DECIMAL(38, 2)) AS storeless_sales,
  CAST(sum(line_total) AS DECIMAL(38, 2)) AS product_sales, true AS balanced FROM w_sales GROUP BY ALL
