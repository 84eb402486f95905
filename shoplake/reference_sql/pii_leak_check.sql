WITH {layers}
, idents AS (
  SELECT DISTINCT v FROM (
    SELECT unnest([email, phone, ip, macAddress, ssn, ein, userAgent, crypto.wallet, password, bank.cardNumber]) AS v
    FROM user_docs
  ) WHERE v IS NOT NULL AND v <> ''
), vals AS (
  SELECT 'bronze_users' AS table_name, column_name, value FROM (UNPIVOT (SELECT first_name, last_name, maiden_name, gender, user_name, role, image, email_address, phone_number, ip_address, mac_address, ssn, ein, user_agent, blood_group, eye_color, hair_color, hair_type, university, crypto_coin, crypto_wallet_hash, crypto_network FROM b_users) ON first_name, last_name, maiden_name, gender, user_name, role, image, email_address, phone_number, ip_address, mac_address, ssn, ein, user_agent, blood_group, eye_color, hair_color, hair_type, university, crypto_coin, crypto_wallet_hash, crypto_network INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'silver_user_profiles' AS table_name, column_name, value FROM (UNPIVOT (SELECT first_name, last_name, maiden_name, gender, user_name, role, image, email_address, phone_number, ip_address, mac_address, ssn, ein, user_agent, blood_group, eye_color, hair_color, hair_type, university, crypto_coin, crypto_wallet_hash, crypto_network, company_city, company_name, job_title, home_city, country FROM s_user_profiles) ON first_name, last_name, maiden_name, gender, user_name, role, image, email_address, phone_number, ip_address, mac_address, ssn, ein, user_agent, blood_group, eye_color, hair_color, hair_type, university, crypto_coin, crypto_wallet_hash, crypto_network, company_city, company_name, job_title, home_city, country INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'dim_users' AS table_name, column_name, value FROM (UNPIVOT (SELECT full_name, gender, role, company_name, job_title, home_city, country FROM g_dim_users) ON full_name, gender, role, company_name, job_title, home_city, country INTO NAME column_name VALUE value)
)
SELECT table_name, column_name, count(DISTINCT value) AS leaked_values
FROM vals WHERE value IN (SELECT v FROM idents)
GROUP BY table_name, column_name
