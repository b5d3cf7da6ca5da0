WITH of_users AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (split = 'train' AND is_fraud IS NULL OR split != 'train' AND is_fraud IS NOT NULL)
               AS label_split_conflict,
           count(*) FILTER (timestamp_reg IS NULL) AS missing_reg_time,
           count(*) FILTER (id_user NOT IN (SELECT id_user FROM attempts)) AS user_without_attempts
    FROM users
), of_attempts AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (split IS NULL) AS unknown_user,
           count(*) FILTER (timestamp_tr IS NULL) AS missing_time,
           count(*) FILTER (timestamp_tr < timestamp_reg) AS before_registration,
           count(*) FILTER (amount IS NULL) AS missing_amount,
           count(*) FILTER (card_mask_hash IS NULL) AS missing_card,
           count(*) FILTER (status IS NULL OR status NOT IN ('success', 'fail')) AS unknown_status,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (tx_id) FROM attempts)) AS repeated_attempt
    FROM attempts LEFT JOIN users USING (id_user)
)
SELECT check_name, rows_checked, violations
FROM (
    FROM (UNPIVOT of_users ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
    UNION ALL
    FROM (UNPIVOT of_attempts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
)
