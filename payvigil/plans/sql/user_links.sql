-- Every distinct pair of a user and a card or a holder name, with the value's reach and its toxicity for that user.
WITH links AS (
    SELECT id_user, 'card' AS kind, card_mask_hash AS value FROM attempts
    UNION
    SELECT id_user, 'holder', card_holder FROM attempts
)
SELECT id_user, kind,
       if(value IS NULL, NULL, count(*) OVER (PARTITION BY kind, value)) AS reach,
       CASE WHEN value IS NOT NULL THEN coalesce(avg(is_fraud) OVER other_users, 0)
            WHEN is_fraud IS NULL THEN 0 END AS toxicity
FROM links LEFT JOIN users USING (id_user)
WINDOW other_users AS (
    PARTITION BY kind, value ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
