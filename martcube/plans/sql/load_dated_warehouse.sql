-- uses warehouse views
, listed AS (SELECT upper(rtrim(store_code)) AS store_code, listed_on, min(upper(rtrim(city_code))) AS city_code FROM store_listing GROUP BY ALL),
filler AS (SELECT listed_on, city_code, min(store_code) AS store_code FROM listed WHERE store_code IN (SELECT store_code FROM w_store) GROUP BY ALL),
nearest AS (SELECT o.order_date, arg_min(d.listed_on, 2 * abs(d.listed_on - o.order_date) + (d.listed_on > o.order_date)::INT) AS listed_on
    FROM (SELECT DISTINCT order_date FROM w_sales) o, (SELECT DISTINCT listed_on FROM listed) d GROUP BY ALL),
priced AS (SELECT s.product_code, s.order_date, coalesce(
    (SELECT p.list_price FROM p_product p WHERE p.item_code = s.product_code AND CAST(p.recorded_at AS DATE) <= s.order_date ORDER BY p.recorded_at DESC, p.list_price LIMIT 1),
    (SELECT p.list_price FROM p_product p WHERE p.item_code = s.product_code ORDER BY p.recorded_at, p.list_price LIMIT 1)) AS list_price
    FROM (SELECT DISTINCT product_code, order_date FROM w_sales) s)
SELECT s.order_code, s.product_code, s.customer_code, s.order_date, f.store_code,
    CASE WHEN t.cust_code IS NOT NULL AND p.cust_code IS NOT NULL THEN 'both' WHEN p.cust_code IS NOT NULL THEN 'postal'
         WHEN t.cust_code IS NOT NULL THEN 'travel' ELSE 'regular' END AS customer_type, r.list_price, s.quantity, s.line_total
FROM w_sales s JOIN w_customer c ON c.customer_code = s.customer_code
JOIN nearest n ON n.order_date = s.order_date JOIN priced r ON r.product_code = s.product_code AND r.order_date = s.order_date
LEFT JOIN filler f ON f.listed_on = n.listed_on AND f.city_code = c.city_code
LEFT JOIN k_travel t ON t.cust_code = s.customer_code AND CAST(t.recorded_at AS DATE) <= s.order_date
LEFT JOIN k_postal p ON p.cust_code = s.customer_code AND CAST(p.recorded_at AS DATE) <= s.order_date
