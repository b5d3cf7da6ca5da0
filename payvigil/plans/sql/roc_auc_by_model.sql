WITH ranked AS (
    SELECT model, is_fraud,
           rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS place
    FROM {{model_scores}}
)
SELECT model,
       count(*) FILTER (is_fraud = 1) AS n_frauds,
       count(*) FILTER (is_fraud = 0) AS n_legit,
       (sum(place * is_fraud) - n_frauds * (n_frauds + 1) / 2) / nullif(n_frauds * n_legit, 0) AS roc_auc
FROM (SELECT unnest(['p1', 'p2', 'p3', 'p_old']) AS model) LEFT JOIN ranked USING (model)
GROUP BY model
