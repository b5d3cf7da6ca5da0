WITH per_user AS (
    SELECT id_user,
           count(DISTINCT card) = 1 AS single_card,
           first(card_country ORDER BY place) FILTER (card_country IS NOT NULL) != min(reg_country) AS abroad,
           count(*) FILTER (error_group = 'antifraud') AS antifraud_errors,
           count(*) FILTER (error_group = 'fraud') AS fraud_errors,
           count(*) FILTER (transaction_type = 'card_init') AS inits,
           count(*) FILTER (transaction_type = 'card_init' AND status = 'fail') AS failed_inits,
           count(tx_id) AS n
    FROM {{user_attempts}}
    GROUP BY id_user
)
SELECT id_user,
       (single_card AND coalesce(abroad, true))::INT AS single_card_country_mm,
       (single_card AND antifraud_errors > 0)::INT AS single_card_antifraud,
       (single_card AND fraud_errors > 0)::INT AS single_card_fraud_err,
       (n > 0 AND inits = n)::INT AS init_only_user,
       (n <= 5 AND failed_inits > 0)::INT AS low_tx_fail_init
FROM per_user
