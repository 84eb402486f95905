WITH landings AS (
  SELECT DISTINCT ON (id, landed_at) *, (SELECT max(landed_at) FROM cart_docs) AS newest FROM cart_docs
), followed AS (
  SELECT *, lead(landed_at, 1, newest) OVER (PARTITION BY id ORDER BY landed_at) AS next_at FROM landings
)
SELECT id AS cart_id, landed_at, userId AS user_id, discountedTotal, CAST(coalesce(len(products), 0) AS INTEGER) AS line_count
FROM followed WHERE next_at > landed_at + INTERVAL 168 HOURS
