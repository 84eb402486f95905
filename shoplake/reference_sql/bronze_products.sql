WITH {layers}
SELECT * FROM b_products
