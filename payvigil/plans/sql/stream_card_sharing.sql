WITH first_uses AS (
    SELECT card_mask_hash, id_user, min(timestamp_tr) AS used FROM attempts WHERE card_mask_hash IS NOT NULL GROUP BY ALL
)
SELECT card_mask_hash,
       count(*) AS n_users,
       first(id_user ORDER BY used, id_user) FILTER (used IS NOT NULL) AS first_user,
       list(used ORDER BY used NULLS LAST)[2] AS shared_since
FROM first_uses
GROUP BY card_mask_hash
HAVING n_users > 1
