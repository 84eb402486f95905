WITH {layers}
SELECT 'carts' AS entity, (SELECT count(*) FROM cart_docs) AS raw_rows,
       (SELECT count(*) FROM cur_carts) AS current_records,
       (SELECT CAST(coalesce(sum(coalesce(len(products), 0)), 0) AS BIGINT) FROM cur_carts) AS line_or_review_elements
UNION ALL
SELECT 'products', (SELECT count(*) FROM product_docs), (SELECT count(*) FROM cur_products),
       (SELECT CAST(coalesce(sum(coalesce(len(reviews), 0)), 0) AS BIGINT) FROM cur_products)
UNION ALL
SELECT 'users', (SELECT count(*) FROM user_docs), (SELECT count(*) FROM cur_users), NULL
