-- Every user with each of their attempts; a user without attempts has one row with a null tx_id.
SELECT *,
       card_mask_hash AS card,
       (epoch_us(timestamp_tr) - epoch_us(timestamp_reg)) / 3.6e9 AS age,
       coalesce(card_country != payment_country, tx_id IS NOT NULL)::INT AS card_pay,
       coalesce(card_country != reg_country, tx_id IS NOT NULL)::INT AS card_reg,
       coalesce(payment_country != reg_country, tx_id IS NOT NULL)::INT AS pay_reg
FROM users LEFT JOIN {{attempt_history}} USING (id_user)
