WITH {layers}
, keyed AS (
  SELECT lower(regexp_replace(reviewer_email, '^\s+|\s+$', '', 'g')) AS email, product_id,
         product_rating, review_date
  FROM b_reviews
)
SELECT sha256(email) AS reviewer_key, count(*) AS reviews, count(DISTINCT product_id) AS products,
       avg(product_rating) AS mean_rating, min(review_date) AS first_review, max(review_date) AS last_review
FROM keyed WHERE email IS NOT NULL AND email <> '' GROUP BY email
