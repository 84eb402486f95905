WITH {layers}
, lines AS (
  SELECT id AS cart_id, unnest(products).id AS pid FROM cur_carts
)
SELECT 'product' AS kind, pid AS missing_id, count(*) AS lines, count(DISTINCT cart_id) AS carts
FROM lines WHERE pid IS NOT NULL AND pid NOT IN (SELECT id FROM cur_products)
GROUP BY pid
UNION ALL
SELECT 'user', userId, CAST(coalesce(sum(coalesce(len(products), 0)), 0) AS BIGINT), count(*)
FROM cur_carts WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM cur_users)
GROUP BY userId
