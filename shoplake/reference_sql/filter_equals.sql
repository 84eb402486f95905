WITH buyers AS (
  SELECT userId AS id FROM cart_docs
  UNION ALL
  SELECT NULL AS id
)
SELECT id FROM buyers WHERE id = 4000005
