SELECT id_user,
       count(*) FILTER (transaction_type = 'card_init' AND prev_type = 'card_init') AS init_to_init_cnt,
       count(*) FILTER (transaction_type = 'card_init' AND prev_status = 'fail') AS init_after_fail_cnt,
       init_to_init_cnt / count(*) AS init_to_init_rate,
       init_after_fail_cnt / count(*) AS init_after_fail_rate
FROM {{user_attempts}}
GROUP BY id_user
