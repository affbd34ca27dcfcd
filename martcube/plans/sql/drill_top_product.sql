-- uses warehouse views
SELECT t.year, t.month, t.product_code, p.description AS product_description, t.total_quantity, t.total_sales FROM (SELECT * FROM (SELECT year, month, product_code, CAST(sum(total_quantity) AS BIGINT) AS total_quantity, CAST(sum(total_sales) AS DECIMAL(38, 2)) AS total_sales FROM w_sales_by_product_day WHERE year = 2023 GROUP BY year, month, product_code) QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_quantity DESC, total_sales DESC, product_code) = 1) t JOIN w_product p USING (product_code)
