SELECT * EXCLUDE (model) FROM {{model_metrics}} WHERE model = 'p1'
