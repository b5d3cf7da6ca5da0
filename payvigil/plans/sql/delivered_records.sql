-- Every distinct record line of both deliveries: its fields (null if the quoting is broken), its id and its time.
WITH lines AS (
    SELECT 'user' AS kind, * FROM user_lines UNION SELECT 'attempt', * FROM attempt_lines
), split AS (
    SELECT kind, line_id,
           if(starts_with(file_name, 'train'), 'train', 'test') AS split,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+')
                THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) END AS raw,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) FOR field IN raw] AS unquoted
    FROM lines
    WHERE line != '' AND NOT starts_with(line, 'id_user,')
), cleaned AS (
    SELECT kind, line_id, split,
           [if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                         '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
            FOR field IN unquoted] AS fields,
           fields[2] AS clock
    FROM split
)
SELECT kind, line_id, split, fields,
       if(regexp_full_match(fields[1], '[0-9]{1,18}'), try_cast(fields[1] AS BIGINT), NULL) AS id,
       make_timestamptz(epoch_us(CASE
           WHEN starts_with(clock, '0000') THEN NULL
           WHEN regexp_full_match(clock, '\d{8}T([01]\d|2[0-3])[0-5]\d[0-5]\d') THEN try_strptime(clock, '%Y%m%dT%H%M%S')
           WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                         || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
           THEN try_cast(regexp_replace(clock, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                - coalesce(try_cast(ltrim(regexp_extract(clock, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
       END)) AS instant
FROM cleaned
