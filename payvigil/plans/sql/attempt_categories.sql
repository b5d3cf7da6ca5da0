-- One row per attempt and encoded field.
SELECT id_user,
       unnest(['card_country', 'card_brand', 'currency', 'payment_country']) AS field,
       unnest([card_country, card_brand, currency, payment_country]) AS category
FROM attempts
