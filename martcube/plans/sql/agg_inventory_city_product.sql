-- uses warehouse views
SELECT st.city_code, a.product_code, CAST(sum(a.total_inventory) AS BIGINT) AS total_inventory FROM w_agg_inventory_store_product a JOIN w_store st USING (store_code) GROUP BY ALL
