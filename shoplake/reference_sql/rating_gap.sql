WITH {layers}
SELECT product_id, category, product_rating, avg_rating, review_count,
       avg_rating - product_rating AS gap
FROM s_products WHERE product_rating IS NOT NULL AND avg_rating IS NOT NULL
