SELECT id_user,
       count(DISTINCT card) AS u_cards,
       count(DISTINCT card_brand) AS u_brands,
       count(DISTINCT card_country) AS u_card_ctry,
       count(DISTINCT currency) AS u_curr,
       count(DISTINCT payment_country) AS u_pay_ctry,
       count(DISTINCT card_holder) AS u_holders,
       count(DISTINCT transaction_type) AS u_tx_types,
       count(*) FILTER (card_type = 'DEBIT') AS ct_debit,
       count(*) FILTER (card_type = 'CREDIT') AS ct_credit,
       count(*) FILTER (card_type = 'PREPAID') AS ct_prepaid,
       ct_credit / count(*) AS pct_credit,
       ct_prepaid / count(*) AS pct_prepaid,
       u_holders / greatest(u_cards, 1) AS holders_per_card
FROM {{user_attempts}}
GROUP BY id_user
