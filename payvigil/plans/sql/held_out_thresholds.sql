WITH trials AS (
    SELECT held_out::INT AS fold, step,
           2 * count(*) FILTER (NOT own AND flagged AND is_fraud = 1)
               / greatest(sum(flagged::INT + is_fraud) FILTER (NOT own), 1) AS tuning_f1,
           count(*) FILTER (own) AS n_users,
           count(*) FILTER (own AND flagged AND is_fraud = 1) AS tp,
           count(*) FILTER (own AND flagged AND is_fraud = 0) AS fp,
           count(*) FILTER (own AND NOT flagged AND is_fraud = 1) AS fn
    FROM (
        SELECT held_out, step, is_fraud, fold = held_out AS own, p1 > step / 200 AS flagged
        FROM (SELECT *, unnest(range(5)) AS held_out
              FROM (SELECT *, unnest(range(10, 190)) AS step FROM {{labelled_scores}}))
    )
    GROUP BY held_out, step
    HAVING n_users BETWEEN 1 AND count(*) - 1
)
SELECT fold, step / 200 AS threshold, tuning_f1, n_users, tp, fp, fn,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS held_out_f1
FROM trials
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY tuning_f1 DESC, (tuning_f1 = 0 AND step = 100) DESC, step) = 1
