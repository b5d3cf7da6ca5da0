WITH totals AS (
    SELECT id_user, count(*) AS n, count(DISTINCT card) AS cards FROM {{user_attempts}} GROUP BY id_user
)
SELECT id_user,
       coalesce(days.active_days, 0) AS active_days,
       coalesce(max_daily_tx, 0) AS max_daily_tx,
       coalesce(max_daily_cards, 0) AS max_daily_cards,
       coalesce(max_daily_fails, 0) AS max_daily_fails,
       coalesce(mean_daily_tx, 0) AS mean_daily_tx,
       coalesce(mean_daily_cards, 0) AS mean_daily_cards,
       n / coalesce(days.active_days, 1) AS tx_per_day,
       cards / coalesce(days.active_days, 1) AS cards_per_day
FROM totals LEFT JOIN {{stream_daily_velocity}} days USING (id_user)
