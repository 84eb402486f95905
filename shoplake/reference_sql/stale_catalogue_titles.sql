WITH current AS (
  SELECT 'shop' AS source, id, products FROM cart_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
  UNION ALL
  SELECT 'partner', id, products FROM partner_carts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), catalogue AS (
  SELECT id, title FROM product_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), lines AS (
  SELECT source, id AS cart_id, unnest(products) AS l FROM current
)
SELECT c.id AS product_id, c.title AS catalogue_title, count(*) AS lines,
       count(*) FILTER (WHERE l.title <> c.title) AS stale_lines,
       count(DISTINCT l.title) FILTER (WHERE l.title <> c.title) AS stale_titles,
       count(DISTINCT source || cart_id) FILTER (WHERE l.title <> c.title) AS carts
FROM lines JOIN catalogue c ON l.id = c.id
GROUP BY c.id, c.title HAVING count(*) FILTER (WHERE l.title <> c.title) > 0
