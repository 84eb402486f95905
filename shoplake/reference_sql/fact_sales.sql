WITH {layers}
SELECT cart_id, user_id, product_id, discounted_total AS sales_amount,
       quantity AS quantity_sold,
       (CAST(round(line_total * 100) AS BIGINT) - CAST(round(discounted_total * 100) AS BIGINT)) / 100.0
         AS discount_amount,
       totalproducts AS total_products, totalquantity AS total_quantity
FROM g_fact_orders
