-- uses warehouse views
, m AS (SELECT year, month, CAST(sum(total_quantity) AS BIGINT) AS total_quantity, CAST(sum(total_sales) AS DECIMAL(38, 2)) AS total_sales FROM w_sales_by_city_day WHERE year = 2024 GROUP BY ALL),
l AS (SELECT *, lag(total_sales) OVER (ORDER BY year, month) AS previous_period_sales FROM m),
c AS (SELECT *, CAST(total_sales - coalesce(previous_period_sales, 0) AS DECIMAL(38, 2)) AS sales_change,
  CAST((total_sales - coalesce(previous_period_sales, 0)) * 100 AS HUGEINT) AS ch_c, CAST(previous_period_sales * 100 AS HUGEINT) AS prev_c FROM l)
SELECT year, month, total_quantity, total_sales, previous_period_sales, sales_change,
  CASE WHEN prev_c IS NULL OR prev_c = 0 THEN NULL ELSE CAST(CAST(sign(ch_c) * sign(prev_c) * ((abs(ch_c) * 20000 + abs(prev_c)) // (2 * abs(prev_c))) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) END AS sales_change_pct
FROM c
