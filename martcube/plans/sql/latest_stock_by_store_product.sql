-- uses warehouse views
SELECT store_code, product_code, snapshot_date, quantity FROM w_inventory QUALIFY row_number() OVER (PARTITION BY store_code, product_code ORDER BY snapshot_date DESC) = 1
