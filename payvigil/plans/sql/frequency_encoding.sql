SELECT id_user,
       count(reg_country) OVER (PARTITION BY split, reg_country) AS country_freq,
       count(*) OVER (PARTITION BY split, coalesce(string_split(email, '@')[2], 'unknown')) AS domain_freq
FROM users
