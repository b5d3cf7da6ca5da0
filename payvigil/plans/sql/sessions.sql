-- Every session; an attempt without a time is a session of its own, with null start and end.
SELECT id_user,
       min(timestamp_tr) AS session_start,
       max(timestamp_tr) AS session_end,
       count(*) AS s_tx,
       count(*) FILTER (status = 'fail') AS s_fails,
       count(DISTINCT card_mask_hash) AS s_cards,
       count(DISTINCT card_holder) AS s_holders,
       s_fails / s_tx AS s_fail_rate
FROM attempts JOIN {{sequence_attempts}} USING (id_user, tx_id)
GROUP BY id_user, session_id
