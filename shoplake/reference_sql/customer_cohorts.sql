WITH {layers}
, dated AS (
  SELECT h.user_id, h.cart_id,
         CAST(date_trunc('month', timezone('UTC', d.order_date)) AS DATE) AS month
  FROM b_cart_header h JOIN cur_order_dates d ON h.cart_id = d.cart_id
  WHERE h.user_id IS NOT NULL
), cohorts AS (
  SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM dated
)
SELECT cohort_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS month_offset,
       count(DISTINCT user_id) AS customers, count(DISTINCT cart_id) AS carts
FROM cohorts GROUP BY 1, 2
