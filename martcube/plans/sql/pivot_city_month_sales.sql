-- uses warehouse views
, cells AS (SELECT city, period_month, sum(total_sales) AS s FROM w_sales_by_city_day GROUP BY ALL)
SELECT c.city, m.period_month, CAST(coalesce(cells.s, 0) AS DECIMAL(38, 2)) AS total_sales
FROM (SELECT DISTINCT city FROM w_sales_by_city_day) c CROSS JOIN (SELECT DISTINCT period_month FROM w_sales_by_city_day) m
LEFT JOIN cells ON cells.city = c.city AND cells.period_month = m.period_month
