WITH {layers}
SELECT f.user_id, count(DISTINCT f.cart_id) AS carts, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS units,
       sum(CAST(round(f.line_total * 100) AS BIGINT)) / 100.0 AS gross,
       sum(CAST(round(f.discounted_total * 100) AS BIGINT)) / 100.0 AS net,
       count(DISTINCT f.category) AS categories,
       min(d.order_date) AS first_order, max(d.order_date) AS last_order
FROM g_fact_orders f LEFT JOIN cur_order_dates d ON f.cart_id = d.cart_id
GROUP BY f.user_id
