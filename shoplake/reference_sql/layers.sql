-- Layer tables as common table expressions over the landed tables (DuckDB dialect).
cur_carts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS _rn FROM cart_docs
  ) WHERE _rn = 1
),
cur_products AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS _rn FROM product_docs
  ) WHERE _rn = 1
),
cur_users AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS _rn FROM user_docs
  ) WHERE _rn = 1
),
b_cart_header AS (
  SELECT TRY_CAST(id AS INTEGER) AS cart_id, TRY_CAST(userId AS INTEGER) AS user_id,
         total, discountedTotal,
         TRY_CAST(totalProducts AS INTEGER) AS totalProducts,
         TRY_CAST(totalQuantity AS INTEGER) AS totalQuantity
  FROM cur_carts
),
b_cart_items AS (
  SELECT TRY_CAST(id AS INTEGER) AS cart_id, TRY_CAST(userId AS INTEGER) AS user_id,
         TRY_CAST(l.id AS INTEGER) AS product_id, l.title AS title, l.price AS price,
         TRY_CAST(l.quantity AS INTEGER) AS quantity, l.total AS line_total,
         l.discountedTotal AS discounted_total, l.discountPercentage AS discount_pct
  FROM (SELECT id, userId, unnest(products) AS l FROM cur_carts)
),
b_products AS (
  SELECT TRY_CAST(id AS INTEGER) AS product_id, title, category, price,
         discountPercentage AS discount_percentage, rating AS product_rating,
         TRY_CAST(stock AS INTEGER) AS quantity_in_stock,
         tags[1] AS tag_1, tags[2] AS tag_2, brand, sku AS product_sku, weight,
         dimensions.width AS product_width, dimensions.height AS product_height,
         dimensions.depth AS product_depth,
         warrantyInformation AS warranty_information,
         shippingInformation AS shipping_information,
         availabilityStatus AS availability_status, returnPolicy AS return_policy,
         TRY_CAST(minimumOrderQuantity AS INTEGER) AS minimum_order_quantity,
         TRY_CAST(meta.createdAt AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(meta.updatedAt AS TIMESTAMPTZ) AS updated_at,
         meta.barcode AS bar_code, meta.qrCode AS qr_code,
         '[' || array_to_string(images, ', ') || ']' AS product_image,
         thumbnail AS product_thumbnail
  FROM cur_products
),
b_reviews AS (
  SELECT TRY_CAST(id AS INTEGER) AS product_id, TRY_CAST(r.rating AS INTEGER) AS product_rating,
         r.comment AS comment, TRY_CAST(r.date AS TIMESTAMPTZ) AS review_date,
         r.reviewerName AS reviewer_name, r.reviewerEmail AS reviewer_email
  FROM (SELECT id, unnest(reviews) AS r FROM cur_products)
),
b_users AS (
  SELECT TRY_CAST(id AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
         maidenName AS maiden_name, TRY_CAST(age AS INTEGER) AS age, gender,
         username AS user_name, role,
         CAST(try_strptime(birthDate, '%Y-%m-%d') AS DATE) AS birth_date, image,
         sha256(email) AS email_address, sha256(phone) AS phone_number,
         sha256(ip) AS ip_address, sha256(macAddress) AS mac_address, sha256(ssn) AS ssn,
         sha256(ein) AS ein, sha256(userAgent) AS user_agent, bloodGroup AS blood_group,
         height, weight, eyeColor AS eye_color, hair.color AS hair_color,
         hair.type AS hair_type, university, crypto.coin AS crypto_coin,
         sha256(crypto.wallet) AS crypto_wallet_hash, crypto.network AS crypto_network
  FROM cur_users
),
b_user_companies AS (
  SELECT id AS user_id, company.name AS company_name, company.title AS job_title,
         company.address.city AS city
  FROM cur_users
),
b_user_locations AS (
  SELECT id AS user_id, address.city AS city, address.country AS country,
         address.coordinates.lat AS lat, address.coordinates.lng AS lng
  FROM cur_users
),
r_metrics AS (
  SELECT product_id, avg(product_rating) AS avg_rating, count(product_rating) AS review_count
  FROM b_reviews GROUP BY product_id
),
s_user_profiles AS (
  SELECT u.*, c.city AS company_city, c.company_name, c.job_title, l.city AS home_city,
         l.country, l.lat, l.lng
  FROM b_users u
  JOIN b_user_companies c ON u.user_id = c.user_id
  JOIN b_user_locations l ON u.user_id = l.user_id
),
s_products AS (
  SELECT p.*, m.avg_rating, m.review_count
  FROM b_products p JOIN r_metrics m ON p.product_id = m.product_id
),
s_orders AS (
  SELECT i.product_id, i.cart_id, i.user_id, h.total, h.discountedTotal, h.totalProducts,
         h.totalQuantity, i.title, i.price, i.quantity, i.line_total, i.discounted_total,
         i.discount_pct, p.category, p.brand
  FROM b_cart_items i
  JOIN b_cart_header h ON i.cart_id = h.cart_id AND i.user_id = h.user_id
  JOIN b_products p ON i.product_id = p.product_id
),
g_dim_users AS (
  SELECT user_id, first_name || ' ' || last_name AS full_name, age, gender, role,
         company_name, job_title, home_city, country, lat, lng
  FROM s_user_profiles
),
g_dim_products AS (
  SELECT product_id, title, category, brand, price, quantity_in_stock, avg_rating,
         review_count, product_sku
  FROM s_products
),
g_fact_orders AS (
  SELECT cart_id, user_id, product_id, totalProducts AS totalproducts,
         totalQuantity AS totalquantity, title, category, brand, quantity, price,
         discount_pct, discounted_total, discountedTotal AS discountedtotal, line_total, total
  FROM s_orders
),
cur_order_dates AS (
  SELECT cart_id, order_date, recorded_at, row_count FROM (
    SELECT cart_id, order_date, recorded_at,
           count(*) OVER (PARTITION BY cart_id) AS row_count,
           row_number() OVER (PARTITION BY cart_id
                              ORDER BY recorded_at DESC, order_date DESC) AS _rn
    FROM order_dates WHERE order_date IS NOT NULL
  ) WHERE _rn = 1
)
