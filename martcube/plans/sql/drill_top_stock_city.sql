-- uses warehouse views
SELECT year, month, city, total_inventory FROM (SELECT year, month, city, CAST(sum(total_inventory) AS BIGINT) AS total_inventory FROM w_inventory_by_day
WHERE year = 2023 AND contains(lower(city), 'ng') GROUP BY year, month, city) QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_inventory DESC, city) = 1
