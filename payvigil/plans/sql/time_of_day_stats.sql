SELECT id_user,
       coalesce(avg(hour(utc)), 0) AS hour_mean,
       coalesce(stddev_samp(hour(utc)), 0) AS hour_std,
       count(*) FILTER (hour(utc) <= 5) AS night_cnt,
       night_cnt / count(*) AS night_rate
FROM {{user_attempts}}
GROUP BY id_user
