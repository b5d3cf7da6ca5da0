SELECT file_name,
       count(*) - count(tx_id) AS n_skipped,
       count(tx_id) - count(fault) AS n_loaded,
       count(fault) AS n_rejected,
       count(*) FILTER (status = 'fail') AS n_fails,
       min(timestamp_tr) AS first_time,
       max(timestamp_tr) AS last_time
FROM (SELECT DISTINCT line_id, file_name FROM attempt_lines) LEFT JOIN {{load_attempt_files}} ON tx_id = line_id
GROUP BY file_name
