WITH {layers}
, per_user AS (
  SELECT user_id, sum(CAST(round(discounted_total * 100) AS BIGINT)) AS net_cents, count(DISTINCT cart_id) AS carts
  FROM g_fact_orders GROUP BY user_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY net_cents DESC NULLS LAST, user_id ASC) AS rank FROM per_user
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.user_id, d.full_name, r.carts, r.net_cents / 100.0 AS net
FROM ranked r LEFT JOIN g_dim_users d ON r.user_id = d.user_id
WHERE r.rank <= 10
