WITH {layers}
, line_sums AS (
  SELECT c.id, c.totalProducts, c.totalQuantity, len(c.products) AS n_lines,
         coalesce((SELECT sum(x.quantity) FROM (SELECT unnest(c.products) AS x)), 0) AS units
  FROM cur_carts c WHERE c.products IS NOT NULL
), review_dates AS (
  SELECT id, unnest(reviews).date AS d FROM cur_products
), line_ids AS (
  SELECT id, unnest(products).id AS pid FROM cur_carts
)
SELECT 'cart_null_user' AS check_name, 'carts' AS entity, (SELECT count(*) FROM cur_carts WHERE userId IS NULL) AS offending
UNION ALL SELECT 'cart_null_lines', 'carts', (SELECT count(*) FROM cur_carts WHERE products IS NULL)
UNION ALL SELECT 'cart_empty_lines', 'carts', (SELECT count(*) FROM cur_carts WHERE len(products) = 0)
UNION ALL SELECT 'cart_header_mismatch', 'carts', (SELECT count(*) FROM line_sums
  WHERE totalProducts IS DISTINCT FROM n_lines OR totalQuantity IS DISTINCT FROM units)
UNION ALL SELECT 'product_bad_created_at', 'products', (SELECT count(*) FROM cur_products
  WHERE meta.createdAt IS NOT NULL AND TRY_CAST(meta.createdAt AS TIMESTAMPTZ) IS NULL)
UNION ALL SELECT 'product_bad_review_date', 'products', (SELECT count(*) FROM review_dates
  WHERE d IS NOT NULL AND TRY_CAST(d AS TIMESTAMPTZ) IS NULL)
UNION ALL SELECT 'user_bad_birth_date', 'users', (SELECT count(*) FROM cur_users
  WHERE birthDate IS NOT NULL AND try_strptime(birthDate, '%Y-%m-%d') IS NULL)
UNION ALL SELECT 'user_empty_email', 'users', (SELECT count(*) FROM cur_users
  WHERE regexp_replace(email, '^\s+|\s+$', '', 'g') = '')
UNION ALL SELECT 'id_out_of_int_range', 'all',
  (SELECT count(*) FROM cur_carts WHERE id NOT BETWEEN -2147483648 AND 2147483647
      OR userId NOT BETWEEN -2147483648 AND 2147483647)
  + (SELECT count(*) FROM line_ids WHERE pid NOT BETWEEN -2147483648 AND 2147483647)
  + (SELECT count(*) FROM cur_products WHERE id NOT BETWEEN -2147483648 AND 2147483647)
  + (SELECT count(*) FROM cur_users WHERE id NOT BETWEEN -2147483648 AND 2147483647)
