WITH RECURSIVE links AS (
    SELECT DISTINCT id_user, card_mask_hash FROM attempts
), spokes AS (
    SELECT id_user, min(id_user) OVER (PARTITION BY card_mask_hash) AS hub FROM links WHERE card_mask_hash IS NOT NULL
), edges AS (
    SELECT id_user AS a, hub AS b FROM spokes UNION SELECT hub, id_user FROM spokes
), reached(id_user, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = id_user
), rings AS (
    SELECT id_user, coalesce(min(origin), id_user) AS ring_id
    FROM (SELECT DISTINCT id_user FROM links) LEFT JOIN reached USING (id_user)
    GROUP BY id_user
), sizes AS (
    SELECT ring_id, count(DISTINCT id_user) AS ring_users, count(DISTINCT card_mask_hash) AS ring_cards
    FROM rings JOIN links USING (id_user)
    GROUP BY ring_id
)
SELECT id_user, ring_id, ring_users, ring_cards FROM rings JOIN sizes USING (ring_id)
