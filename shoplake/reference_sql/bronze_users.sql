WITH {layers}
SELECT * FROM b_users
