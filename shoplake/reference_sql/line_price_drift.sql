WITH {layers}
, per_price AS (
  SELECT product_id, price, count(*) AS n FROM b_cart_items WHERE product_id IS NOT NULL
  GROUP BY product_id, price
)
SELECT p.product_id, CAST(sum(p.n) AS BIGINT) AS lines,
       CAST(coalesce(sum(CASE WHEN p.price IS DISTINCT FROM c.price THEN p.n END), 0) AS BIGINT) AS drifted_lines,
       min(p.price) AS min_line_price, max(p.price) AS max_line_price,
       any_value(c.price) AS catalogue_price
FROM per_price p JOIN b_products c ON p.product_id = c.product_id
GROUP BY p.product_id
