WITH {layers}, placed AS (
  SELECT CAST(date_trunc('month', timezone('UTC', d.order_date)) AS DATE) AS month, u.country, f.category,
         f.cart_id, f.user_id, f.quantity, f.line_total, f.discounted_total
  FROM g_fact_orders f LEFT JOIN cur_order_dates d ON f.cart_id = d.cart_id
  LEFT JOIN g_dim_users u ON f.user_id = u.user_id
)
SELECT month, country, category, grouping(month) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, count(DISTINCT cart_id) AS carts,
       count(DISTINCT user_id) AS customers, coalesce(sum(quantity), 0) AS units,
       coalesce(sum(CAST(round(line_total * 100) AS BIGINT)), 0) / 100.0 AS gross,
       coalesce(sum(CAST(round(discounted_total * 100) AS BIGINT)), 0) / 100.0 AS net
FROM placed GROUP BY CUBE (month, country, category) HAVING count(*) > 0
