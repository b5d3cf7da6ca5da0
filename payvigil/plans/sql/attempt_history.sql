-- Every attempt with its UTC time, its place in the user's history and the attempt before it.
SELECT *,
       make_timestamp(epoch_us(timestamp_tr)) AS utc,
       coalesce(status = 'fail', false)::INT AS failed,
       row_number() OVER in_order AS place,
       count(*) OVER (PARTITION BY id_user) AS history_size,
       (epoch_us(timestamp_tr) - lag(epoch_us(timestamp_tr)) OVER in_order) / 1e6 AS gap,
       lag(tx_id) OVER in_order AS prev_tx_id,
       lag(status) OVER in_order AS prev_status,
       lag(transaction_type) OVER in_order AS prev_type,
       lag(error_group) OVER in_order AS prev_error,
       coalesce(card_mask_hash != lag(card_mask_hash) OVER in_order, true) AS switched
FROM attempts
WINDOW in_order AS (PARTITION BY id_user ORDER BY timestamp_tr NULLS LAST, tx_id)
