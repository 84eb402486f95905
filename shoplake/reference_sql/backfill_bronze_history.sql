WITH landed AS (
  SELECT 'carts' AS entity, id, landed_at, coalesce(len(products), 0) AS parts FROM cart_docs
  UNION ALL SELECT 'products', id, landed_at, coalesce(len(reviews), 0) FROM product_docs
  UNION ALL SELECT 'users', id, landed_at, 0 FROM user_docs
), months AS (
  SELECT DISTINCT date_trunc('month', landed_at) AS month FROM landed
), records AS (
  SELECT m.month, l.entity, l.id, max_by(l.parts, l.landed_at) AS parts
  FROM months m JOIN landed l ON l.landed_at < m.month + INTERVAL 1 MONTH
  GROUP BY m.month, l.entity, l.id
), tables(table_name, entity, per_part) AS (VALUES
  ('bronze_cart_header', 'carts', false), ('bronze_cart_items', 'carts', true),
  ('bronze_products', 'products', false), ('bronze_reviews', 'products', true),
  ('bronze_users', 'users', false), ('bronze_user_companies', 'users', false), ('bronze_user_locations', 'users', false)
)
SELECT CAST(strftime(m.month + INTERVAL 1 MONTH - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS run_date, t.table_name,
       CAST(coalesce(sum(CASE WHEN r.id IS NULL THEN 0 WHEN t.per_part THEN r.parts ELSE 1 END), 0) AS BIGINT) AS row_count
FROM months m CROSS JOIN tables t LEFT JOIN records r ON r.month = m.month AND r.entity = t.entity
GROUP BY m.month, t.table_name
