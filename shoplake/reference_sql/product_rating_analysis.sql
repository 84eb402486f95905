WITH {layers}
SELECT category, count(*) AS products, CAST(sum(review_count) AS BIGINT) AS reviews,
       CASE WHEN sum(review_count) > 0 THEN sum(avg_rating * review_count) / sum(review_count) END AS mean_rating,
       min(avg_rating) AS min_product_rating, max(avg_rating) AS max_product_rating
FROM g_dim_products GROUP BY category
