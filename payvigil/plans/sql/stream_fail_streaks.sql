WITH marked AS (
    SELECT *, sum(1 - failed) OVER (PARTITION BY id_user ORDER BY place) AS streak
    FROM {{attempt_history}}
    WHERE timestamp_tr IS NOT NULL
), running AS (
    SELECT *, (sum(failed) OVER (PARTITION BY id_user, streak ORDER BY place))::BIGINT AS so_far FROM marked
)
SELECT id_user, count(*) AS n_attempts, arg_max(tx_id, place) AS last_tx_id,
       count(*) FILTER (so_far = 1) AS num_fail_streaks, max(so_far) AS max_consec_fails,
       arg_max(so_far, place) AS open_streak
FROM running
GROUP BY id_user
