WITH merged AS MATERIALIZED (
    FROM {{merge_user_delivery}}
), earlier AS MATERIALIZED (
    SELECT id_user, max_card_toxicity AS old_max_card_toxicity, max_holder_toxicity AS old_max_holder_toxicity
    FROM {{card_toxicity}} JOIN {{holder_toxicity}} USING (id_user)
), later AS (
    WITH users AS (FROM merged)
    FROM (SELECT id_user, is_fraud FROM users)
    JOIN {{card_toxicity}} USING (id_user)
    JOIN {{holder_toxicity}} USING (id_user)
)
SELECT *,
       greatest(max_card_toxicity, max_holder_toxicity) > 0
           AND greatest(old_max_card_toxicity, old_max_holder_toxicity, 0) = 0 AS newly_exposed
FROM later LEFT JOIN earlier USING (id_user)
