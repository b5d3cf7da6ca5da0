SELECT card_mask_hash,
       count(DISTINCT id_user) AS n_users,
       count(DISTINCT id_user) FILTER (is_fraud IS NOT NULL) AS labelled_users,
       count(DISTINCT id_user) FILTER (is_fraud = 1) AS fraud_users,
       fraud_users / greatest(labelled_users, 1) AS fraud_rate,
       count(DISTINCT card_holder) AS n_holders,
       count(*) AS n_attempts,
       count(*) FILTER (status = 'fail') AS n_fails,
       min(timestamp_tr) AS first_use,
       max(timestamp_tr) AS last_use
FROM attempts LEFT JOIN users USING (id_user)
WHERE card_mask_hash IS NOT NULL
GROUP BY card_mask_hash
