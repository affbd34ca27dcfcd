-- uses warehouse views
, cells AS (SELECT product_code, period_month, sum(total_quantity) AS s FROM w_sales_by_product_day GROUP BY ALL)
SELECT p.product_code, m.period_month, CAST(coalesce(cells.s, 0) AS BIGINT) AS total_quantity
FROM (SELECT DISTINCT product_code FROM w_sales_by_product_day) p CROSS JOIN (SELECT DISTINCT period_month FROM w_sales_by_product_day) m
LEFT JOIN cells ON cells.product_code = p.product_code AND cells.period_month = m.period_month
