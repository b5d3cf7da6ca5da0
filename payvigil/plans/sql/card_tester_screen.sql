SELECT id_user, tx_count, u_cards, fail_rate, max_consec_fails, fail_switch_cnt,
       row_number() OVER (ORDER BY fail_switch_cnt DESC, u_cards DESC, id_user) AS screen_rank
FROM {{status_counts}}
JOIN {{diversity_counts}} USING (id_user)
JOIN {{fail_streaks}} USING (id_user)
JOIN {{card_switching}} USING (id_user)
WHERE fail_switch_cnt > 0
