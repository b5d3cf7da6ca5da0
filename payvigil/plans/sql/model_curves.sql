WITH steps AS (
    SELECT model, score, count(*) AS n, sum(is_fraud) AS frauds FROM {{model_scores}} GROUP BY model, score
)
SELECT model,
       row_number() OVER from_top AS step_no,
       score,
       (sum(n) OVER from_top)::BIGINT AS n_flagged,
       (sum(frauds) OVER from_top)::BIGINT AS tp,
       tp / n_flagged AS precision,
       tp / greatest(sum(frauds) OVER (PARTITION BY model), 1) AS recall,
       tp / n_flagged * frauds / greatest(sum(frauds) OVER (PARTITION BY model), 1) AS ap_gain
FROM steps
WINDOW from_top AS (PARTITION BY model ORDER BY score DESC)
