WITH changes AS (
    SELECT id_user, lag(gap) OVER (PARTITION BY id_user ORDER BY place) - gap AS change FROM {{user_attempts}}
)
SELECT id_user, coalesce(avg(change), 0) AS mean_acceleration, coalesce(max(change), 0) AS max_acceleration
FROM changes
GROUP BY id_user
