SELECT id_user,
       count(*) FILTER (status = 'success' AND transaction_type = 'card_init') AS succ_on_init,
       count(DISTINCT card) FILTER (status = 'success') AS succ_cards,
       succ_on_init / greatest(count(*) FILTER (status = 'success'), 1) AS succ_on_init_rate,
       succ_cards / greatest(count(DISTINCT card), 1) AS succ_cards_pct,
       coalesce(avg(card_pay + card_reg + pay_reg) FILTER (status = 'success'), 0) AS succ_mm_rate
FROM {{user_attempts}}
GROUP BY id_user
