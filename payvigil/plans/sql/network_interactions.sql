SELECT id_user,
       max(max_card_toxicity) * count(DISTINCT card) AS card_toxicity_x_cards,
       max(max_card_toxicity) * coalesce(avg(failed), 0) AS card_toxicity_x_fail_rate,
       max(cards_shared_2plus) * count(*) FILTER (prev_status = 'fail' AND switched) AS shared_cards_x_fail_switch,
       count(*) FILTER (error_group = 'antifraud') * sum(card_reg)::BIGINT AS antifraud_x_country_mm
FROM {{user_attempts}} JOIN {{card_toxicity}} USING (id_user) JOIN {{card_sharing}} USING (id_user)
GROUP BY id_user
