WITH first_model AS (
  SELECT userId AS id FROM cart_docs
  UNION ALL
  SELECT NULL AS id
), second_model AS (
  SELECT * FROM first_model WHERE id = 4000005
)
SELECT 'first_model' AS model, 'unique' AS test,
       (SELECT count(*) FROM (SELECT id FROM first_model WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'first_model', 'not_null', (SELECT count(*) FROM first_model WHERE id IS NULL)
UNION ALL
SELECT 'second_model', 'unique',
       (SELECT count(*) FROM (SELECT id FROM second_model WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'second_model', 'not_null', (SELECT count(*) FROM second_model WHERE id IS NULL)
