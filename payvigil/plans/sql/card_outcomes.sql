WITH cards AS (
    SELECT id_user, count(*) AS uses, avg(failed) AS rate,
           (epoch_us(max(timestamp_tr)) - epoch_us(min(timestamp_tr))) / 3.6e9 AS lifespan
    FROM {{attempt_history}}
    WHERE card_mask_hash IS NOT NULL
    GROUP BY id_user, card_mask_hash
)
SELECT id_user,
       coalesce(avg(rate), 0) AS mean_fail_rate_per_card,
       coalesce(max(rate), 0) AS max_fail_rate_per_card,
       count(*) FILTER (rate = 1) AS cards_all_failed,
       count(*) FILTER (rate < 1) AS cards_any_success,
       count(*) FILTER (uses = 1) AS cards_used_once,
       cards_all_failed / count(*) AS cards_all_failed_pct,
       cards_used_once / count(*) AS cards_once_pct,
       coalesce(max(uses), 0) AS max_card_uses,
       coalesce(avg(uses), 0) AS mean_card_uses,
       coalesce(avg(lifespan), 0) AS mean_card_lifespan_h
FROM users LEFT JOIN cards USING (id_user)
GROUP BY id_user
