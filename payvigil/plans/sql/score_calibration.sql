SELECT model, (10 * len([edge FOR edge IN range(1, 10) IF score > edge / 10]))::INT AS from_pct, count(*) AS n_users,
       avg(score) AS mean_score, avg(is_fraud) AS fraud_rate, avg(pow(score - is_fraud, 2)) AS brier
FROM {{model_scores}}
GROUP BY ALL
