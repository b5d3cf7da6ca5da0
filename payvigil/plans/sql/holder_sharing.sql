SELECT id_user, coalesce(max(reach), 0) AS max_holder_n_users, coalesce(avg(reach), 0) AS mean_holder_n_users
FROM users LEFT JOIN (FROM {{user_links}} WHERE kind = 'holder') USING (id_user)
GROUP BY id_user
