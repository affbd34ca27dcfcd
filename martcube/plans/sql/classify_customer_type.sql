-- uses warehouse views
SELECT c.cust_code AS customer_code, CASE WHEN t.c IS NOT NULL AND p.c IS NOT NULL THEN 'both' WHEN p.c IS NOT NULL THEN 'postal'
  WHEN t.c IS NOT NULL THEN 'travel' ELSE 'regular' END AS customer_type
  FROM (SELECT DISTINCT cust_code FROM n_customer WHERE cust_code IS NOT NULL) c
  LEFT JOIN (SELECT DISTINCT cust_code AS c FROM n_travel) t ON t.c = c.cust_code
  LEFT JOIN (SELECT DISTINCT cust_code AS c FROM n_postal) p ON p.c = c.cust_code
