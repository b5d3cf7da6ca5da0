WITH combined AS (
    SELECT *, 0 AS is_new FROM attempts
    UNION ALL BY NAME
    SELECT * EXCLUDE (split, fault), 1 AS is_new FROM {{load_attempt_files}} WHERE fault IS NULL
), marked AS (
    SELECT *,
           count(*) FILTER (status IS DISTINCT FROM 'fail')
               OVER (PARTITION BY id_user ORDER BY timestamp_tr NULLS LAST, is_new, tx_id) AS streak
    FROM combined
), measured AS (
    SELECT *, count(*) FILTER (status = 'fail') OVER (PARTITION BY id_user, streak) AS streak_size
    FROM marked
    LEFT JOIN (SELECT card_mask_hash, count(DISTINCT id_user) AS reach FROM combined GROUP BY ALL) USING (card_mask_hash)
)
SELECT id_user,
       count(*) FILTER (is_new = 1) AS new_attempts,
       count(tx_id) AS tx_count,
       count(*) FILTER (status = 'fail') AS tx_fail,
       count(DISTINCT card_mask_hash) AS u_cards,
       coalesce(max(streak_size), 0) AS max_consec_fails,
       coalesce(max(reach), 0) AS max_card_n_users
FROM users LEFT JOIN measured USING (id_user)
GROUP BY id_user
