SELECT *,
       if(is_fraud IS NULL, NULL, (row_number() OVER (PARTITION BY is_fraud ORDER BY id_user) - 1) % 5)::INT AS fold,
       coalesce(avg(is_fraud) OVER (), 0) AS prior
FROM users
