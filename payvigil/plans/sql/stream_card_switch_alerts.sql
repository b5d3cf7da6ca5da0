SELECT tx_id, id_user, timestamp_tr, prev_tx_id, prev_error, gap AS gap_seconds
FROM {{attempt_history}}
WHERE timestamp_tr IS NOT NULL AND prev_error IN ('fraud', 'antifraud') AND switched
