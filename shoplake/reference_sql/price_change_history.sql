WITH versions AS (
  SELECT DISTINCT id, landed_at, price FROM product_docs
), lagged AS (
  SELECT id, landed_at, price, lag(price) OVER (PARTITION BY id ORDER BY landed_at) AS old_price,
         row_number() OVER (PARTITION BY id ORDER BY landed_at) AS n
  FROM versions
)
SELECT id AS product_id, landed_at, old_price, price AS new_price
FROM lagged WHERE n > 1 AND old_price IS DISTINCT FROM price
