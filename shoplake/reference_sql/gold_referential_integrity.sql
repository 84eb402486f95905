WITH {layers}
SELECT 'product' AS check_name, count(*) AS fact_rows, count(DISTINCT f.product_id) AS distinct_keys
FROM g_fact_orders f WHERE f.product_id IS NULL OR f.product_id NOT IN (SELECT product_id FROM g_dim_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'user', count(*), count(DISTINCT f.user_id)
FROM g_fact_orders f WHERE f.user_id IS NULL OR f.user_id NOT IN (SELECT user_id FROM g_dim_users WHERE user_id IS NOT NULL)
