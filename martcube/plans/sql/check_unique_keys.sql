-- Raw key values held by two or more rows, codes normalised.
WITH keys AS (
    SELECT 'office' AS table_name, upper(rtrim(city_code)) AS key_value FROM office
    UNION ALL SELECT 'store', upper(rtrim(store_code)) FROM store
    UNION ALL SELECT 'product', upper(rtrim(item_code)) FROM product
    UNION ALL SELECT 'stock', concat_ws('|', coalesce(upper(rtrim(store_code)), ''), coalesce(upper(rtrim(product_code)), ''),
        coalesce(strftime(CAST(recorded_at AS DATE), '%Y-%m-%d'), '')) FROM stock
    UNION ALL SELECT 'customer_master', upper(rtrim(cust_code)) FROM customer_master
    UNION ALL SELECT 'travel_customer', upper(rtrim(cust_code)) FROM travel_customer
    UNION ALL SELECT 'postal_customer', upper(rtrim(cust_code)) FROM postal_customer
    UNION ALL SELECT 'sales_order', upper(rtrim(order_code)) FROM sales_order
    UNION ALL SELECT 'order_line', concat_ws('|', coalesce(upper(rtrim(order_code)), ''), coalesce(upper(rtrim(product_code)), '')) FROM order_line
)
SELECT table_name, coalesce(key_value, '') AS key_value, count(*) AS occurrences FROM keys GROUP BY ALL HAVING count(*) > 1
