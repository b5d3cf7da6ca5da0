SELECT model, fold, n_users, n_frauds, threshold, f1 FROM {{tuned_thresholds}}
