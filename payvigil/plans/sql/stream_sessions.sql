SELECT * FROM {{sessions}} WHERE session_start IS NOT NULL
