SELECT 'carts' AS entity, id, max(landed_at) AS landed_at, count(*) AS arrivals,
       count(DISTINCT landed_at) AS versions, min(landed_at) AS first_landed_at
FROM cart_docs GROUP BY id
UNION ALL
SELECT 'products', id, max(landed_at), count(*), count(DISTINCT landed_at), min(landed_at)
FROM product_docs GROUP BY id
UNION ALL
SELECT 'users', id, max(landed_at), count(*), count(DISTINCT landed_at), min(landed_at)
FROM user_docs GROUP BY id
