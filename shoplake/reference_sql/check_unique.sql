WITH {layers}
,
d0 AS (SELECT cart_id AS v, count(*) AS n FROM b_cart_header WHERE cart_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d1 AS (SELECT product_id AS v, count(*) AS n FROM b_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d2 AS (SELECT user_id AS v, count(*) AS n FROM b_users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d3 AS (SELECT user_id AS v, count(*) AS n FROM g_dim_users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d4 AS (SELECT product_id AS v, count(*) AS n FROM g_dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT 'bronze_cart_header' AS table_name, 'cart_id' AS column_name, (SELECT count(*) FROM d0) AS duplicated_values, (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d0) AS duplicate_rows, (SELECT count(*) FROM d0) = 0 AS passed
UNION ALL
SELECT 'bronze_products' AS table_name, 'product_id' AS column_name, (SELECT count(*) FROM d1) AS duplicated_values, (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d1) AS duplicate_rows, (SELECT count(*) FROM d1) = 0 AS passed
UNION ALL
SELECT 'bronze_users' AS table_name, 'user_id' AS column_name, (SELECT count(*) FROM d2) AS duplicated_values, (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d2) AS duplicate_rows, (SELECT count(*) FROM d2) = 0 AS passed
UNION ALL
SELECT 'dim_users' AS table_name, 'user_id' AS column_name, (SELECT count(*) FROM d3) AS duplicated_values, (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d3) AS duplicate_rows, (SELECT count(*) FROM d3) = 0 AS passed
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, (SELECT count(*) FROM d4) AS duplicated_values, (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d4) AS duplicate_rows, (SELECT count(*) FROM d4) = 0 AS passed
