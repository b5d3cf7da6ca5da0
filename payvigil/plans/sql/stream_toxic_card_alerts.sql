SELECT tx_id, id_user, timestamp_tr, card_mask_hash, labelled_users, fraud_users, fraud_rate AS toxicity
FROM attempts JOIN {{card_summary}} USING (card_mask_hash) LEFT JOIN users USING (id_user)
WHERE is_fraud IS NULL AND fraud_users > 0
