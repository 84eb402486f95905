WITH versions AS (
  SELECT DISTINCT id, landed_at, title, category, brand, price FROM product_docs
), compared AS (
  SELECT *, lag({'t': title, 'c': category, 'b': brand, 'p': price}) OVER w AS old, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY landed_at)
)
SELECT id AS product_id, row_number() OVER w AS version, title, category, brand, price,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
FROM compared
WHERE n = 1 OR old IS DISTINCT FROM {'t': title, 'c': category, 'b': brand, 'p': price}
WINDOW w AS (PARTITION BY id ORDER BY landed_at)
