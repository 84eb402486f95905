WITH {layers}
, per_product AS (
  SELECT category, product_id, sum(CAST(round(discounted_total * 100) AS BIGINT)) AS net_cents, CAST(sum(quantity) AS BIGINT) AS units
  FROM g_fact_orders GROUP BY category, product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY net_cents DESC NULLS LAST, product_id) AS rank
  FROM per_product
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, net_cents / 100.0 AS net, units
FROM ranked WHERE rank <= 5
