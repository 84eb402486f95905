WITH {layers}
, holds AS (
  SELECT DISTINCT cart_id, product_id FROM g_fact_orders
), singles AS (
  SELECT product_id, count(*) AS carts FROM holds GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts
  FROM holds a JOIN holds b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT p.product_a, p.product_b, p.carts, sa.carts AS carts_a, sb.carts AS carts_b
FROM pairs p JOIN singles sa ON p.product_a = sa.product_id JOIN singles sb ON p.product_b = sb.product_id
