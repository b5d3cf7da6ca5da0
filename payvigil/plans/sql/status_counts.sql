SELECT id_user,
       count(tx_id) AS tx_count,
       count(*) FILTER (status = 'success') AS tx_success,
       count(*) FILTER (status = 'fail') AS tx_fail,
       tx_fail / greatest(tx_count, 1) AS fail_rate,
       tx_success / greatest(tx_count, 1) AS success_rate,
       tx_fail / greatest(tx_success, 1) AS fail_to_succ,
       count(DISTINCT card) / greatest(tx_count, 1) AS cards_per_tx,
       tx_fail / greatest(count(DISTINCT card), 1) AS fail_per_card,
       tx_fail * count(DISTINCT card) AS fail_x_cards,
       (tx_count > 0)::INT AS has_tx,
       (tx_success > 0)::INT AS has_success
FROM {{user_attempts}}
GROUP BY id_user
