WITH {layers}

SELECT 'bronze_cart_header' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM b_cart_header
UNION ALL
SELECT 'bronze_cart_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE quantity IS NULL) = 0 AS passed FROM b_cart_items
UNION ALL
SELECT 'dim_users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM g_dim_users
UNION ALL
SELECT 'dim_users' AS table_name, 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE full_name IS NULL) = 0 AS passed FROM g_dim_users
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) = 0 AS passed FROM g_dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL) = 0 AS passed FROM g_dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'brand' AS column_name, count(*) FILTER (WHERE brand IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE brand IS NULL) = 0 AS passed FROM g_dim_products
UNION ALL
SELECT 'fact_orders' AS table_name, 'cart_id' AS column_name, count(*) FILTER (WHERE cart_id IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE cart_id IS NULL) = 0 AS passed FROM g_fact_orders
UNION ALL
SELECT 'fact_orders' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM g_fact_orders
UNION ALL
SELECT 'fact_orders' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) = 0 AS passed FROM g_fact_orders
UNION ALL
SELECT 'fact_orders' AS table_name, 'line_total' AS column_name, count(*) FILTER (WHERE line_total IS NULL) AS null_rows, count(*) AS row_count, count(*) FILTER (WHERE line_total IS NULL) = 0 AS passed FROM g_fact_orders
