-- uses warehouse views
SELECT * FROM w_inventory_by_day
