WITH {layers}
SELECT * FROM b_cart_items
