SELECT id_user,
       count(*) FILTER (prev_status = 'fail' AND switched) AS fail_switch_cnt,
       count(*) FILTER (prev_status = 'success' AND switched) AS succ_switch_cnt,
       count(*) FILTER (prev_status = 'fail' AND NOT switched) AS fail_same_card_cnt,
       count(*) FILTER (prev_error = 'antifraud' AND switched) AS antifraud_then_switch,
       count(*) FILTER (prev_error = 'fraud' AND switched) AS fraud_then_switch,
       fail_switch_cnt / count(*) AS fail_switch_rate,
       fail_same_card_cnt / count(*) AS fail_same_card_rate,
       fail_switch_cnt / greatest(fail_same_card_cnt, 1) AS switch_vs_retry_ratio,
       fail_switch_cnt * count(DISTINCT card) AS fail_switch_x_cards,
       fail_switch_cnt * count(*) FILTER (error_group = 'antifraud') AS antifraud_x_switch
FROM {{user_attempts}}
GROUP BY id_user
