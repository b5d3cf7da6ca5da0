SELECT id_user,
       count(s_tx) AS num_sessions,
       coalesce(max(s_tx), 0) AS max_session_tx,
       coalesce(max(s_cards), 0) AS max_session_cards,
       coalesce(max(s_fails), 0) AS max_session_fails,
       coalesce(max(s_fail_rate), 0) AS max_session_fail_rate,
       count(*) FILTER (s_cards > 1) AS sessions_multi_cards,
       sessions_multi_cards / count(*) AS sessions_multi_cards_pct,
       max_session_cards * max_session_fails AS session_cards_x_fails
FROM users LEFT JOIN {{sessions}} USING (id_user)
GROUP BY id_user
