SELECT * FROM {{card_summary}} WHERE n_users > 1
