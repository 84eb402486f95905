WITH {layers}
SELECT product_id, title, count(DISTINCT cart_id) AS carts, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(CAST(round(line_total * 100) AS BIGINT)) / 100.0 AS gross, sum(CAST(round(discounted_total * 100) AS BIGINT)) / 100.0 AS net
FROM g_fact_orders GROUP BY product_id, title
