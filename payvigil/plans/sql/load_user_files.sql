WITH checked AS (
    SELECT *,
           CASE WHEN len(fields) IS DISTINCT FROM if(split = 'train', 7, 6) THEN 'fields'
                WHEN id IS NULL THEN 'id'
                WHEN fields[2] IS NOT NULL AND instant IS NULL THEN 'time'
                WHEN split = 'train' AND coalesce(fields[7], '') NOT IN ('0', '1') THEN 'label' END AS fault
    FROM {{delivered_records}}
    WHERE kind = 'user'
), valid AS (
    SELECT line_id, id AS id_user, instant AS timestamp_reg, fields[3] AS email, fields[4] AS gender,
           fields[5] AS reg_country, fields[6] AS traffic_type, try_cast(fields[7] AS INT) AS is_fraud
    FROM checked
    WHERE fault IS NULL
)
SELECT * FROM (SELECT line_id, split, fault FROM checked) LEFT JOIN valid USING (line_id)
