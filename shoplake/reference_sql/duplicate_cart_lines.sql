WITH {layers}
, lines AS (SELECT id AS cart_id, unnest(products) AS line FROM cur_carts)
SELECT cart_id, line.id AS product_id, count(*) AS copies, line.quantity AS quantity
FROM lines GROUP BY cart_id, line HAVING count(*) > 1
