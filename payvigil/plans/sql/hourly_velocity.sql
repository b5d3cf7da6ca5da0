SELECT id_user,
       coalesce(max(n_attempts), 0) AS max_hourly_tx,
       coalesce(max(n_cards), 0) AS max_hourly_cards,
       coalesce(max(n_fails), 0) AS max_hourly_fails
FROM users LEFT JOIN {{stream_hourly_velocity}} USING (id_user)
GROUP BY id_user
