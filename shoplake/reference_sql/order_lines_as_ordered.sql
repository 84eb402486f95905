WITH {layers}, lines AS (
  SELECT c.id AS cart_id, d.order_date, generate_subscripts(c.products, 1) AS line_no, unnest(c.products) AS line
  FROM cur_carts c JOIN cur_order_dates d ON c.id = d.cart_id
)
SELECT l.cart_id, l.line_no, l.line.id AS product_id, l.order_date, l.line.price AS price,
       p.landed_at AS version_at, p.title AS catalogue_title, p.category, p.brand, p.price AS catalogue_price
FROM lines l ASOF LEFT JOIN product_docs p ON l.line.id = p.id AND l.order_date >= p.landed_at
