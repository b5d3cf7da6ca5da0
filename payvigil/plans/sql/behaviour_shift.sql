SELECT id_user,
       coalesce(avg(failed) FILTER (place <= ceil(history_size / 2)), 0) AS fh_fail_rate,
       coalesce(avg(failed) FILTER (place > ceil(history_size / 2)), 0) AS sh_fail_rate,
       if(count(tx_id) < 2, 0, fh_fail_rate - sh_fail_rate) AS fail_rate_shift,
       count(DISTINCT card) FILTER (place <= ceil(history_size / 2)) AS fh_cards,
       count(DISTINCT card) FILTER (place > ceil(history_size / 2)) AS sh_cards,
       fail_rate_shift * count(DISTINCT card) AS fail_shift_x_cards
FROM {{user_attempts}}
GROUP BY id_user
