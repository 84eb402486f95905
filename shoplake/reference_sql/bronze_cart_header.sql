WITH {layers}
SELECT * FROM b_cart_header
