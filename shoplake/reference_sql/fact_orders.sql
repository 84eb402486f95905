WITH {layers}
SELECT * FROM g_fact_orders
