-- uses warehouse views
, cells AS (SELECT p.description AS product, s.store_city AS city, sum(s.line_total) AS v FROM w_sales_store s JOIN w_product p ON p.product_code = s.product_code JOIN w_customer c ON c.customer_code = s.customer_code GROUP BY ALL)
SELECT pr.product, ci.city, CAST(coalesce(cells.v, 0) AS DECIMAL(38, 2)) AS total_sales
FROM (SELECT DISTINCT product FROM cells) pr CROSS JOIN (SELECT DISTINCT city FROM cells) ci LEFT JOIN cells ON cells.product = pr.product AND cells.city = ci.city
