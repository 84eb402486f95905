WITH {layers}, reviews AS (
  SELECT nullif(trim(lower(email), ' ' || chr(9) || chr(10)), '') AS email
  FROM (SELECT email FROM site_reviews UNION ALL SELECT reviewer_email FROM b_reviews)
), guests AS (
  SELECT email, count(*) AS reviews, regexp_replace(split_part(email, '@', 1), '[.\s]', '', 'g') AS name
  FROM reviews WHERE email IS NOT NULL
    AND email NOT IN (SELECT trim(lower(email), ' ' || chr(9) || chr(10)) FROM user_docs WHERE email IS NOT NULL)
  GROUP BY email
), customers AS (
  SELECT id, regexp_replace(lower(firstName || lastName), '[.\s]', '', 'g') AS name
  FROM cur_users WHERE firstName <> '' AND lastName <> ''
)
SELECT sha256(g.email) AS guest_key, c.id AS user_id, CAST(levenshtein(g.name, c.name) AS INTEGER) AS edits, g.reviews
FROM guests g JOIN customers c ON abs(length(g.name) - length(c.name)) <= 2 AND levenshtein(g.name, c.name) <= 2
