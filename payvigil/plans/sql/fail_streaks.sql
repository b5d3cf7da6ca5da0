WITH fails AS (
    SELECT id_user, place - row_number() OVER (PARTITION BY id_user ORDER BY place) AS streak
    FROM {{attempt_history}}
    WHERE status = 'fail'
), streaks AS (
    SELECT id_user, max(size) AS longest, count(*) AS n, avg(size) AS mean
    FROM (SELECT id_user, count(*) AS size FROM fails GROUP BY id_user, streak)
    GROUP BY id_user
), totals AS (
    SELECT id_user, count(DISTINCT card) AS cards,
           count(*) FILTER (status = 'fail' AND timestamp_tr < first_succ_time) AS early_fails
    FROM {{user_attempts}} LEFT JOIN {{sequence_attempts}} USING (id_user, tx_id)
    GROUP BY id_user
)
SELECT id_user,
       coalesce(longest, 0) AS max_consec_fails,
       coalesce(n, 0) AS num_fail_streaks,
       coalesce(mean, 0) AS avg_fail_streak,
       early_fails AS fails_before_first_succ,
       max_consec_fails / greatest(cards, 1) AS consec_fails_per_card,
       max_consec_fails * cards AS consec_fails_x_cards
FROM totals LEFT JOIN streaks USING (id_user)
