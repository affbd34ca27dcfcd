-- uses warehouse views
SELECT * FROM w_agg_inventory_store_product
