WITH {layers}
SELECT * FROM s_products
