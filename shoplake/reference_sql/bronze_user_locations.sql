WITH {layers}
SELECT * FROM b_user_locations
