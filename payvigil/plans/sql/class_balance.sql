SELECT count(is_fraud) AS labelled,
       count(*) FILTER (is_fraud = 1) AS frauds,
       count(*) FILTER (is_fraud = 0) AS legit,
       count(*) - labelled AS unlabelled,
       frauds / nullif(labelled, 0) AS prior,
       legit / nullif(frauds, 0) AS pos_weight
FROM users
