WITH {layers}
SELECT p.*, m.avg_rating, coalesce(m.review_count, 0) AS review_count
FROM b_products p LEFT JOIN r_metrics m ON p.product_id = m.product_id
