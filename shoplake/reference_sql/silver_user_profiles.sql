WITH {layers}
SELECT * FROM s_user_profiles
