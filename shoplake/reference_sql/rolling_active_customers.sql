WITH {layers}, active AS (
  SELECT DISTINCT h.user_id, CAST(d.order_date AS DATE) AS day
  FROM b_cart_header h JOIN cur_order_dates d ON h.cart_id = d.cart_id WHERE h.user_id IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active
)
SELECT d.day, count(DISTINCT a.user_id) FILTER (a.day = d.day) AS customers_1d,
       count(DISTINCT a.user_id) FILTER (a.day > d.day - 7) AS customers_7d,
       count(DISTINCT a.user_id) AS customers_30d
FROM days d LEFT JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
