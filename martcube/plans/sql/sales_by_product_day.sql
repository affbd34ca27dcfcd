-- uses warehouse views
SELECT * FROM w_sales_by_product_day
