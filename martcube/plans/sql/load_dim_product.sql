-- uses warehouse views
SELECT CAST(row_number() OVER (ORDER BY product_code) AS BIGINT) AS product_key, product_code, description, size, weight, list_price FROM w_product
