WITH {layers}
, sold AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT cart_id) AS carts
  FROM g_fact_orders GROUP BY product_id
)
SELECT p.product_id, p.title, p.quantity_in_stock, p.availability_status, s.units_sold, s.carts,
       CASE WHEN s.units_sold <> 0 THEN CAST(p.quantity_in_stock AS DOUBLE) / s.units_sold END AS stock_cover
FROM b_products p JOIN sold s ON p.product_id = s.product_id
WHERE p.quantity_in_stock IS NOT NULL AND p.quantity_in_stock <= 10
