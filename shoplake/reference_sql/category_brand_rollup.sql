WITH {layers}
SELECT 'detail' AS level, category, brand, count(*) AS lines, sum(CAST(round(discounted_total * 100) AS BIGINT)) / 100.0 AS net
FROM g_fact_orders GROUP BY category, brand
UNION ALL
SELECT 'category', category, NULL, count(*), sum(CAST(round(discounted_total * 100) AS BIGINT)) / 100.0 FROM g_fact_orders GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(CAST(round(discounted_total * 100) AS BIGINT)) / 100.0 FROM g_fact_orders
