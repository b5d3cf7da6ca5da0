WITH holders AS (
    SELECT id_user, count(DISTINCT card_mask_hash) AS cards, avg(failed) AS rate
    FROM {{attempt_history}}
    WHERE card_holder IS NOT NULL
    GROUP BY id_user, card_holder
), cards AS (
    SELECT id_user, count(*) AS n_cards, count(*) FILTER (holders > 1) AS n_multi
    FROM (
        SELECT id_user, count(DISTINCT card_holder) AS holders
        FROM attempts WHERE card_mask_hash IS NOT NULL GROUP BY id_user, card_mask_hash
    )
    GROUP BY id_user
)
SELECT id_user,
       coalesce(max(holders.cards), 0) AS max_cards_per_holder,
       coalesce(avg(holders.cards), 0) AS mean_cards_per_holder,
       coalesce(max(rate), 0) AS max_holder_fail_rate,
       coalesce(avg(rate), 0) AS mean_holder_fail_rate,
       count(*) FILTER (holders.cards > 1) AS holders_multi_cards,
       coalesce(max(n_multi), 0) AS cards_multi_holders,
       coalesce(max(n_multi / n_cards), 0) AS cards_multi_holders_pct,
       holders_multi_cards * coalesce(max(n_cards), 0) AS holders_multi_x_cards
FROM users LEFT JOIN holders USING (id_user) LEFT JOIN cards USING (id_user)
GROUP BY id_user
