SELECT model,
       coalesce(COLUMNS(['n_users', 'n_frauds']), 0),
       coalesce(threshold, 0.5) AS threshold,
       coalesce(COLUMNS(['tp', 'fp', 'fn', 'tn', 'precision', 'recall', 'f1', 'pr_auc', 'brier']), 0)
FROM (SELECT unnest(['p1', 'p2', 'p3', 'p_old']) AS model)
LEFT JOIN (FROM {{tuned_thresholds}} WHERE fold = -1) USING (model)
LEFT JOIN (SELECT model, sum(ap_gain) AS pr_auc FROM {{model_curves}} GROUP BY model) USING (model)
LEFT JOIN (SELECT model, avg(pow(score - is_fraud, 2)) AS brier FROM {{model_scores}} GROUP BY model) USING (model)
