WITH categories AS (
    FROM {{attempt_categories}}
    UNION ALL SELECT id_user, 'reg_country', reg_country FROM users
    UNION ALL SELECT id_user, 'traffic_type', traffic_type FROM users
)
SELECT field, category, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud, n_fraud / n_rows AS fraud_rate,
       (n_fraud + 50 * max(prior)) / (n_rows + 50) AS smoothed_rate
FROM categories JOIN {{users_in_folds}} USING (id_user)
WHERE is_fraud IS NOT NULL AND category IS NOT NULL
GROUP BY field, category
