SELECT cust_code AS customer_code, customer_name, city_code, first_order_date FROM customer_master
