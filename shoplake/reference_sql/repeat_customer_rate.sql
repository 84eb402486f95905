WITH {layers}
, per_user AS (
  SELECT user_id, count(DISTINCT cart_id) AS n, count(*) AS rows FROM b_cart_header
  WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2)) / count(*) END AS repeat_rate,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS carts
FROM per_user
