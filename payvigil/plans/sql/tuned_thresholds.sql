-- Every threshold tried on every model and fold (-1 for all folds), and the best of each kept.
WITH trials AS (
    SELECT model, fold, step,
           count(*) AS n_users,
           count(*) FILTER (is_fraud = 1) AS n_frauds,
           count(*) FILTER (is_fraud = 1 AND score > step / 200) AS tp,
           count(*) FILTER (is_fraud = 0 AND score > step / 200) AS fp,
           n_frauds - tp AS fn,
           n_users - n_frauds - fp AS tn,
           tp / greatest(tp + fp, 1) AS precision,
           tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM (
        SELECT *, unnest(range(10, 190)) AS step
        FROM (SELECT * EXCLUDE (fold), unnest([fold, -1]) AS fold FROM {{model_scores}})
    )
    GROUP BY model, fold, step
)
SELECT *, step / 200 AS threshold
FROM trials
QUALIFY row_number() OVER (PARTITION BY model, fold ORDER BY f1 DESC, (f1 = 0 AND step = 100) DESC, step) = 1
