WITH gaps AS (
    SELECT id_user,
           if(status = 'fail', epoch_us(utc) - lag(epoch_us(utc)) OVER by_status, NULL) / 1e6 AS fail_gap,
           if(transaction_type = 'card_init', epoch_us(utc) - lag(epoch_us(utc)) OVER by_type, NULL) / 1e6 AS init_gap
    FROM {{user_attempts}}
    WINDOW by_status AS (PARTITION BY id_user, status ORDER BY place),
           by_type AS (PARTITION BY id_user, transaction_type ORDER BY place)
)
SELECT id_user,
       count(*) FILTER (fail_gap < 10) AS rapid_fail_10s,
       count(*) FILTER (fail_gap < 30) AS rapid_fail_30s,
       count(*) FILTER (fail_gap < 60) AS rapid_fail_60s,
       count(*) FILTER (fail_gap < 300) AS rapid_fail_300s,
       count(*) FILTER (init_gap < 60) AS rapid_init_60s,
       count(*) FILTER (init_gap < 300) AS rapid_init_300s,
       rapid_fail_60s / count(*) AS rapid_fail_per_tx
FROM gaps
GROUP BY id_user
