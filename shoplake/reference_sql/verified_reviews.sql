WITH {layers}
, keyed AS (
  SELECT product_id,
         CASE WHEN lower(regexp_replace(reviewer_email, '^\s+|\s+$', '', 'g')) <> ''
              THEN sha256(lower(regexp_replace(reviewer_email, '^\s+|\s+$', '', 'g'))) END AS key
  FROM b_reviews
), users AS (
  SELECT TRY_CAST(id AS INTEGER) AS user_id,
         sha256(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS key
  FROM cur_users
  WHERE TRY_CAST(id AS INTEGER) IS NOT NULL
    AND lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> ''
), verified AS (
  SELECT DISTINCT b.product_id, u.key
  FROM (SELECT DISTINCT user_id, product_id FROM g_fact_orders) b JOIN users u ON b.user_id = u.user_id
)
SELECT k.product_id, count(*) AS reviews, count(v.key) AS verified,
       count(v.key) / count(*) AS verified_share
FROM keyed k LEFT JOIN verified v ON k.product_id = v.product_id AND k.key = v.key
GROUP BY k.product_id
