SELECT * EXCLUDE (basis) FROM {{blend_searches}} WHERE basis = 'rank'
