WITH days AS (
    SELECT id_user, count(*) AS n, count(DISTINCT card_mask_hash) AS cards, sum(failed)::BIGINT AS fails
    FROM {{attempt_history}}
    WHERE utc IS NOT NULL
    GROUP BY id_user, utc::DATE
)
SELECT id_user, count(*) AS active_days, max(n) AS max_daily_tx, max(cards) AS max_daily_cards,
       max(fails) AS max_daily_fails, avg(n) AS mean_daily_tx, avg(cards) AS mean_daily_cards
FROM days
GROUP BY id_user
