WITH {layers}
SELECT CAST(floor(d.age / 10) * 10 AS INTEGER) AS age_band, d.gender,
       count(DISTINCT f.user_id) AS customers,
       sum(CAST(round(f.discounted_total * 100) AS BIGINT)) / 100.0 AS net
FROM g_fact_orders f LEFT JOIN g_dim_users d ON f.user_id = d.user_id
GROUP BY 1, 2
