SELECT is_fraud, fold, unnest(['p1', 'p2', 'p3', 'p_old']) AS model, unnest([p1, p2, p3, p_old]) AS score
FROM {{labelled_scores}}
