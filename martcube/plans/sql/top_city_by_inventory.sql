-- uses warehouse views
SELECT year, city, total_inventory FROM (SELECT year, city, CAST(sum(total_inventory) AS BIGINT) AS total_inventory FROM w_inventory_by_day GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY year ORDER BY total_inventory DESC, city) = 1
