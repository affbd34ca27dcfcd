-- uses warehouse views
, firsts AS (SELECT customer_code, min(date_trunc('month', order_date)) AS f FROM w_sales GROUP BY ALL)
SELECT year(f)::INT AS cohort_year, month(f)::INT AS cohort_month, date_diff('month', f, date_trunc('month', order_date))::INT AS months_later,
  (SELECT count(*) FROM firsts g WHERE g.f = firsts.f) AS cohort_size, count(DISTINCT customer_code) AS active_customers, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_sales
FROM w_sales JOIN firsts USING (customer_code) GROUP BY f, date_trunc('month', order_date)
