WITH current AS (
  SELECT 'shop' AS source, id, userId, products FROM cart_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
  UNION ALL
  SELECT 'partner', id, userId, products FROM partner_carts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), lines AS (
  SELECT source, id, userId, unnest(products) AS l FROM current
), gaps AS (
  SELECT source, id, userId,
         abs(CAST(round(l.total * 100) AS BIGINT) * (10000 - CAST(round(l.discountPercentage * 100) AS BIGINT))
             - CAST(round(l.discountedTotal * 100) AS BIGINT) * 10000) AS gap
  FROM lines
)
SELECT source, id AS cart_id, min(userId) AS user_id, count(*) AS lines,
       count(*) FILTER (WHERE gap > 10000) AS anomalous_lines, max(gap) / 10000.0 AS largest_gap
FROM gaps GROUP BY source, id HAVING count(*) FILTER (WHERE gap > 10000) > 0
