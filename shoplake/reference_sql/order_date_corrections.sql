WITH dated AS (
  SELECT DISTINCT cart_id, order_date, recorded_at FROM order_dates WHERE order_date IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY recorded_at ASC, order_date DESC) AS f,
            row_number() OVER (PARTITION BY cart_id ORDER BY recorded_at DESC, order_date DESC) AS l
  FROM dated
)
SELECT a.cart_id, a.order_date AS first_date, b.order_date AS corrected_date,
       a.recorded_at AS first_recorded, b.recorded_at AS corrected_recorded,
       (epoch_us(b.recorded_at) - epoch_us(a.recorded_at)) / 3600000000.0 AS delay_hours
FROM ranked a JOIN ranked b ON a.cart_id = b.cart_id AND a.f = 1 AND b.l = 1
WHERE a.order_date <> b.order_date
