WITH measured AS (
    SELECT model, unnest(['f1', 'precision', 'recall', 'pr_auc', 'brier']) AS metric,
           unnest([f1, "precision", recall, pr_auc, brier]) AS value
    FROM {{model_metrics}}
), compared AS (
    SELECT metric,
           max(value) FILTER (model = 'p_old') AS champion,
           max(value) FILTER (model = 'p1') AS challenger,
           if(abs(challenger - champion) > 1e-12, challenger - champion, 0) AS delta,
           CASE WHEN delta = 0 THEN 'tie' WHEN (delta > 0) != (metric = 'brier') THEN 'challenger'
                ELSE 'champion' END AS better
    FROM measured
    GROUP BY metric
)
SELECT *,
       bool_or(metric = 'f1' AND better = 'challenger') OVER ()
           OR count(*) FILTER (better = 'challenger') OVER () >= 3 AS promoted
FROM compared
