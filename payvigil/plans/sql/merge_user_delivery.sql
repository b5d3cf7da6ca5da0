WITH delivered AS (
    SELECT id_user, timestamp_reg, email, gender, reg_country, traffic_type, is_fraud, split
    FROM {{load_user_files}}
    WHERE fault IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id_user)
), changed AS (
    FROM delivered EXCEPT FROM users
)
SELECT *, if(id_user IN (SELECT id_user FROM users), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM users ANTI JOIN changed USING (id_user)
