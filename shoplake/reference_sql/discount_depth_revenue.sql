WITH {layers}
SELECT CAST(floor(discount_pct / 5) * 5 AS INTEGER) AS band, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(CAST(round(line_total * 100) AS BIGINT)) / 100.0 AS gross, sum(CAST(round(discounted_total * 100) AS BIGINT)) / 100.0 AS net,
       (sum(CAST(round(line_total * 100) AS BIGINT)) - sum(CAST(round(discounted_total * 100) AS BIGINT))) / 100.0 AS discount
FROM g_fact_orders GROUP BY 1
