-- uses warehouse views
SELECT year, month, store_code, city, total_inventory FROM (SELECT year, month, store_code, city, CAST(sum(total_inventory) AS BIGINT) AS total_inventory FROM w_inventory_by_day GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_inventory DESC, store_code) = 1
