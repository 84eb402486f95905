WITH {layers}
SELECT * FROM s_orders
