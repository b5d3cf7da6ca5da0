WITH checked AS (
    SELECT *, line_id AS tx_id,
           CASE WHEN len(fields) IS DISTINCT FROM 13 THEN 'fields'
                WHEN id IS NULL THEN 'id'
                WHEN fields[2] IS NOT NULL AND instant IS NULL THEN 'time'
                WHEN NOT regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?') THEN 'amount' END AS fault
    FROM {{delivered_records}}
    WHERE kind = 'attempt'
), valid AS (
    SELECT tx_id, id AS id_user, instant AS timestamp_tr, try_cast(fields[3] AS DOUBLE) AS amount, fields[4] AS status,
           fields[5] AS transaction_type, fields[6] AS error_group, fields[7] AS currency, fields[8] AS card_brand,
           fields[9] AS card_type, fields[10] AS card_country, fields[11] AS card_holder,
           fields[12] AS card_mask_hash, fields[13] AS payment_country
    FROM checked
    WHERE fault IS NULL
)
SELECT * FROM (SELECT tx_id, split, fault FROM checked) LEFT JOIN valid USING (tx_id)
