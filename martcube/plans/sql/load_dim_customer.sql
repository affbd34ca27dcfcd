-- uses warehouse views
SELECT CAST(row_number() OVER (ORDER BY customer_code) AS BIGINT) AS customer_key, customer_code, customer_name, city_code, first_order_date, customer_type FROM w_customer
