WITH {layers}
SELECT CAST(date_trunc('month', timezone('UTC', d.order_date)) AS DATE) AS month,
       count(DISTINCT f.cart_id) AS carts, CAST(sum(f.quantity) AS BIGINT) AS units,
       sum(CAST(round(f.discounted_total * 100) AS BIGINT)) / 100.0 AS net
FROM g_fact_orders f JOIN cur_order_dates d ON f.cart_id = d.cart_id
GROUP BY 1
