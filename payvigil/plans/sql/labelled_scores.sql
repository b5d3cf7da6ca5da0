SELECT id_user, is_fraud, p1, p2, p3, p_old,
       ((row_number() OVER (PARTITION BY is_fraud ORDER BY id_user) - 1) % 5)::INT AS fold
FROM users JOIN risk_scores USING (id_user)
WHERE is_fraud IS NOT NULL
