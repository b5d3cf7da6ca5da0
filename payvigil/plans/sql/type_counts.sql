SELECT id_user,
       count(*) FILTER (transaction_type = 'card_init') AS tt_card_init,
       count(*) FILTER (transaction_type = 'card_recurring') AS tt_card_recurring,
       count(*) FILTER (transaction_type = 'google-pay') AS tt_google_pay,
       count(*) FILTER (transaction_type = 'apple-pay') AS tt_apple_pay,
       count(*) FILTER (transaction_type = 'resign') AS tt_resign,
       count(*) FILTER (transaction_type = 'card_init' AND status = 'fail') AS init_fail,
       count(*) FILTER (transaction_type = 'card_init' AND status = 'success') AS init_succ,
       count(*) FILTER (transaction_type = 'card_recurring' AND status = 'fail') AS recur_fail,
       count(*) FILTER (transaction_type = 'card_recurring' AND status = 'success') AS recur_succ,
       tt_card_init / count(*) AS init_rate,
       tt_card_recurring / count(*) AS recur_rate,
       init_fail / greatest(tt_card_init, 1) AS init_fail_rate,
       init_succ / greatest(tt_card_init, 1) AS init_succ_rate,
       init_fail / greatest(count(DISTINCT card), 1) AS init_fail_per_card,
       init_fail * count(DISTINCT card_holder) AS init_fail_x_holders,
       (tt_card_recurring > 0)::INT AS has_recurring
FROM {{user_attempts}}
GROUP BY id_user
