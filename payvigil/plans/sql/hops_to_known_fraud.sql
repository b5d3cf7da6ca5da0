WITH RECURSIVE links AS (
    SELECT DISTINCT id_user, card_mask_hash FROM attempts
), reached(id_user, hops, nearest_fraud) USING KEY (id_user) AS (
    SELECT id_user, 0, id_user FROM users WHERE is_fraud = 1
    UNION ALL
    SELECT other.id_user, min(hops) + 1, min(nearest_fraud)
    FROM reached JOIN links own USING (id_user) JOIN links other USING (card_mask_hash)
    WHERE other.id_user NOT IN (SELECT id_user FROM recurring.reached)
    GROUP BY other.id_user
)
SELECT id_user, hops, nearest_fraud FROM users LEFT JOIN reached USING (id_user)
