SELECT * EXCLUDE (model) FROM {{model_curves}} WHERE model = 'p1'
