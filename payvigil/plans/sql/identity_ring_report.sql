WITH RECURSIVE links AS (
    SELECT id_user, 'card' AS kind, card_mask_hash AS value FROM attempts
    UNION
    SELECT id_user, 'holder', card_holder FROM attempts
), uncommon AS (
    FROM links QUALIFY count(*) OVER (PARTITION BY kind, value) <= 50
), edges AS (
    SELECT DISTINCT one.id_user AS a, other.id_user AS b
    FROM uncommon one JOIN uncommon other USING (kind, value)
    WHERE one.id_user != other.id_user
), reached(id_user, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = id_user
), rings AS (
    SELECT id_user, min(origin) AS ring_id FROM reached GROUP BY id_user
)
SELECT ring_id,
       count(DISTINCT id_user) AS n_users,
       count(DISTINCT id_user) FILTER (is_fraud IS NOT NULL) AS labelled_users,
       count(DISTINCT id_user) FILTER (is_fraud = 1) AS fraud_users,
       fraud_users / greatest(labelled_users, 1) AS fraud_rate,
       count(*) AS n_attempts
FROM rings JOIN attempts USING (id_user) LEFT JOIN users USING (id_user)
GROUP BY ring_id
