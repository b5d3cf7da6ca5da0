-- Every triple of weights tried at every threshold, on the scores themselves and on their ranks.
WITH inputs AS (
    SELECT 'score' AS basis, is_fraud, p1 AS x1, p2 AS x2, p3 AS x3 FROM {{labelled_scores}}
    UNION ALL
    SELECT 'rank', is_fraud,
           (rank() OVER (ORDER BY p1) + count(*) OVER (ORDER BY p1)) / 2 / count(*) OVER (),
           (rank() OVER (ORDER BY p2) + count(*) OVER (ORDER BY p2)) / 2 / count(*) OVER (),
           (rank() OVER (ORDER BY p3) + count(*) OVER (ORDER BY p3)) / 2 / count(*) OVER ()
    FROM {{labelled_scores}}
), weights AS (
    SELECT unnest(['score', 'rank']) AS basis, w1::INT AS w1_pct, w2::INT AS w2_pct, (100 - w1 - w2)::INT AS w3_pct
    FROM (SELECT w1, unnest(range(5, 55, 5)) AS w2 FROM range(20, 75, 5) firsts(w1))
    WHERE 100 - w1 - w2 BETWEEN 5 AND 50
), verdicts AS (
    SELECT *, (w1_pct * x1 + w2_pct * x2 + w3_pct * x3) / 100 - step / 200 > 1e-12 AS flagged
    FROM (SELECT *, unnest(range(10, 190)) AS step FROM weights) LEFT JOIN inputs USING (basis)
), trials AS (
    SELECT basis, w1_pct, w2_pct, w3_pct, step,
           2 * count(*) FILTER (flagged AND is_fraud = 1)
               / greatest(count(*) FILTER (flagged) + count(*) FILTER (is_fraud = 1), 1) AS f1
    FROM verdicts
    GROUP BY ALL
), tuned AS (
    SELECT basis, w1_pct, w2_pct, w3_pct,
           if(max(f1) > 0, first(step ORDER BY f1 DESC, step) / 200, 0.5) AS threshold, max(f1) AS f1
    FROM trials
    GROUP BY basis, w1_pct, w2_pct, w3_pct
)
SELECT *,
       if(max(f1) OVER (PARTITION BY basis) > 0,
          row_number() OVER (PARTITION BY basis ORDER BY f1 DESC, w1_pct, w2_pct) = 1,
          w1_pct = 50 AND w2_pct = 20) AS chosen
FROM tuned
