WITH {layers}
SELECT * FROM b_reviews
