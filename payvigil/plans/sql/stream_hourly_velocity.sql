SELECT id_user,
       make_timestamptz(epoch_us(date_trunc('hour', utc))) AS hour_start,
       count(*) AS n_attempts,
       count(DISTINCT card_mask_hash) AS n_cards,
       sum(failed)::BIGINT AS n_fails
FROM {{attempt_history}}
WHERE utc IS NOT NULL
GROUP BY ALL
