WITH {layers}
SELECT d.country, count(DISTINCT f.user_id) AS customers, count(DISTINCT f.cart_id) AS carts,
       sum(CAST(round(f.discounted_total * 100) AS BIGINT)) / 100.0 AS net
FROM g_fact_orders f LEFT JOIN g_dim_users d ON f.user_id = d.user_id
GROUP BY d.country
