SELECT id_user, coalesce(p1 > (SELECT threshold FROM {{evaluation_report}}), false)::INT AS is_fraud
FROM users LEFT JOIN risk_scores USING (id_user)
WHERE users.is_fraud IS NULL
