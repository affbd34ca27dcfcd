-- uses warehouse views
SELECT city, product_code, CAST(sum(total_inventory) AS BIGINT) AS total_inventory FROM w_inventory_by_day GROUP BY ALL
