SELECT tx_id, id_user,
       (epoch_us(timestamp_tr) - epoch_us(timestamp_reg)) / 3.6e9 AS h_since_reg,
       utc::DATE AS tx_date,
       hour(utc)::INT AS tx_hour,
       (isodow(utc) - 1)::INT AS tx_dow,
       coalesce(hour(utc) <= 5, false)::INT AS is_night,
       coalesce(card_country != payment_country, true)::INT AS mm_card_pay,
       coalesce(card_country != reg_country, true)::INT AS mm_card_reg,
       coalesce(payment_country != reg_country, true)::INT AS mm_pay_reg,
       mm_card_pay + mm_card_reg + mm_pay_reg AS mm_total,
       failed AS is_fail,
       coalesce(length(card_holder), 0)::INT AS holder_len,
       coalesce(len(regexp_extract_all(card_holder, '[^\t-\r\x{85}\p{Z}]+')), 0)::INT AS holder_words
FROM {{attempt_history}} LEFT JOIN users USING (id_user)
