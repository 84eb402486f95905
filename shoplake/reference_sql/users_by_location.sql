WITH {layers}
SELECT country, home_city, count(*) AS users, count(company_name) AS with_company,
       avg(age) AS mean_age
FROM g_dim_users GROUP BY country, home_city
