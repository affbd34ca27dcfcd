-- uses warehouse views
SELECT CAST(row_number() OVER (ORDER BY store_code) AS BIGINT) AS store_key, store_code, city_code, phone FROM w_store
