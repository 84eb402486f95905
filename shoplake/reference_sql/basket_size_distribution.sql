WITH {layers}
, sized AS (
  SELECT c.id, CAST(coalesce(len(c.products), 0) AS INTEGER) AS lines_in_cart,
         coalesce((SELECT sum(CAST(round(x.discountedTotal * 100) AS BIGINT)) FROM (SELECT unnest(c.products) AS x)), 0) AS net_cents
  FROM cur_carts c
)
SELECT lines_in_cart, count(*) AS carts, sum(net_cents) / 100.0 AS net FROM sized GROUP BY lines_in_cart
