WITH {layers}
SELECT i.product_id, i.cart_id, i.user_id, h.total, h.discountedTotal, h.totalProducts,
       h.totalQuantity, i.title, i.price, i.quantity, i.line_total, i.discounted_total,
       i.discount_pct, p.category, p.brand
FROM b_cart_items i
JOIN b_cart_header h ON i.cart_id = h.cart_id AND i.user_id = h.user_id
LEFT JOIN b_products p ON i.product_id = p.product_id
