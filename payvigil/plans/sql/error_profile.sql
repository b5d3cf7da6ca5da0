SELECT id_user,
       count(*) FILTER (error_group != '') AS err_count,
       count(DISTINCT error_group) FILTER (error_group != '') AS err_unique,
       count(*) FILTER (error_group = 'fraud') AS err_fraud,
       count(*) FILTER (error_group = 'antifraud') AS err_antifraud,
       count(*) FILTER (error_group = '3ds error') AS err_3ds_error,
       count(*) FILTER (error_group = 'insufficient funds error') AS err_insufficient_funds_error,
       count(*) FILTER (error_group = 'do not honor') AS err_do_not_honor,
       count(*) FILTER (error_group = 'card problem') AS err_card_problem,
       count(*) FILTER (error_group = 'cvv error') AS err_cvv_error,
       count(*) FILTER (error_group = 'issuer decline') AS err_issuer_decline,
       count(*) FILTER (error_group = 'invalid data') AS err_invalid_data,
       count(*) FILTER (error_group = 'expired error') AS err_expired_error,
       count(DISTINCT card) FILTER (error_group = 'fraud') AS fraud_err_cards,
       count(DISTINCT card) FILTER (error_group = 'antifraud') AS antifraud_err_cards,
       err_count / count(*) AS err_rate,
       err_fraud / count(*) AS fraud_err_rate,
       err_antifraud / count(*) AS antifraud_err_rate,
       err_unique / greatest(err_count, 1) AS err_diversity,
       err_count / greatest(count(DISTINCT card), 1) AS err_per_card,
       err_count * count(DISTINCT card) AS err_x_cards,
       err_antifraud * count(DISTINCT card) AS antifraud_x_cards,
       (err_fraud > 0)::INT AS has_fraud_err,
       (err_antifraud > 0)::INT AS has_antifraud_err
FROM {{user_attempts}}
GROUP BY id_user
