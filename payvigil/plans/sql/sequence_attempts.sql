SELECT tx_id, id_user,
       place - 1 AS tx_rank,
       gap AS tdiff,
       count(*) FILTER (gap IS NULL OR gap > 1800) OVER (PARTITION BY id_user ORDER BY place) AS session_id,
       prev_status,
       switched::INT AS card_changed,
       min(timestamp_tr) FILTER (status = 'success') OVER (PARTITION BY id_user) AS first_succ_time
FROM {{attempt_history}}
