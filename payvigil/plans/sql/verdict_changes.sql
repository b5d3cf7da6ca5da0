WITH tuned AS (
    SELECT model, threshold FROM {{model_metrics}}
), judged AS (
    SELECT *,
           p1 > (SELECT threshold FROM tuned WHERE model = 'p1') AS flagged,
           p_old > (SELECT threshold FROM tuned WHERE model = 'p_old') AS was_flagged
    FROM users JOIN risk_scores USING (id_user)
)
SELECT id_user, is_fraud, p_old AS previous_score, p1 AS score, if(flagged, 'flagged', 'cleared') AS change
FROM judged
WHERE flagged != was_flagged
