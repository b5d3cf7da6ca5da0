SELECT id_user, split,
       (rank() OVER by_p1 + count(*) OVER by_p1) / 2 / count(*) OVER population AS p1_rank,
       (rank() OVER by_p2 + count(*) OVER by_p2) / 2 / count(*) OVER population AS p2_rank,
       (rank() OVER by_p3 + count(*) OVER by_p3) / 2 / count(*) OVER population AS p3_rank
FROM users JOIN risk_scores USING (id_user)
WINDOW population AS (PARTITION BY split),
       by_p1 AS (PARTITION BY split ORDER BY p1),
       by_p2 AS (PARTITION BY split ORDER BY p2),
       by_p3 AS (PARTITION BY split ORDER BY p3)
