SELECT id_user, p1 AS score,
       CASE WHEN p1 > 0.9 THEN 'block' WHEN p1 > 0.3 THEN 'review' ELSE 'pass' END AS band,
       if(band = 'review', row_number() OVER (PARTITION BY band ORDER BY p1 DESC, id_user), NULL) AS queue_place
FROM users JOIN risk_scores USING (id_user)
WHERE is_fraud IS NULL
