WITH {layers}
SELECT * FROM g_dim_users
