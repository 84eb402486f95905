WITH {layers}
SELECT brand, count(DISTINCT product_id) AS products, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(CAST(round(discounted_total * 100) AS BIGINT)) / 100.0 AS net
FROM g_fact_orders GROUP BY brand
