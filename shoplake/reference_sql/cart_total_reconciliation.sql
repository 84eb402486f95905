WITH {layers}
, sums AS (
  SELECT c.id AS cart_id, CAST(len(c.products) AS BIGINT) AS line_count,
         c.totalProducts AS header_products,
         coalesce((SELECT sum(x.quantity) FROM (SELECT unnest(c.products) AS x)), 0)::BIGINT AS line_units,
         c.totalQuantity AS header_quantity,
         coalesce((SELECT sum(CAST(round(x.total * 100) AS BIGINT)) FROM (SELECT unnest(c.products) AS x)), 0)::BIGINT AS line_total_cents,
         CAST(round(c.total * 100) AS BIGINT) AS header_total_cents,
         coalesce((SELECT sum(CAST(round(x.discountedTotal * 100) AS BIGINT)) FROM (SELECT unnest(c.products) AS x)), 0)::BIGINT AS line_net_cents,
         CAST(round(c.discountedTotal * 100) AS BIGINT) AS header_net_cents
  FROM cur_carts c WHERE c.products IS NOT NULL
)
SELECT * FROM sums
WHERE line_count IS DISTINCT FROM header_products OR line_units IS DISTINCT FROM header_quantity
   OR line_total_cents IS DISTINCT FROM header_total_cents OR line_net_cents IS DISTINCT FROM header_net_cents
