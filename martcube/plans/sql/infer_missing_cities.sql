-- uses warehouse views
SELECT city_code, city_name, office_address, state FROM placeholder
