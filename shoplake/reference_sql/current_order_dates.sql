WITH {layers}
SELECT * FROM cur_order_dates
