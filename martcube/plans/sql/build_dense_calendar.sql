-- uses warehouse views
, days AS (SELECT CAST(d AS DATE) AS d FROM range((SELECT min(order_date) FROM sales_order), (SELECT max(order_date) FROM sales_order) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  UNION SELECT order_date FROM k_order UNION SELECT CAST(recorded_at AS DATE) FROM k_stock)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d AS full_date, day(d)::INT AS day, month(d)::INT AS month,
  quarter(d)::INT AS quarter, year(d)::INT AS year, (dayofweek(d) + 1)::INT AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend FROM days
