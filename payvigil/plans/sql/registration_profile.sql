SELECT id_user,
       coalesce(hour(utc), 0)::INT AS reg_hour,
       coalesce(isodow(utc) - 1, 0)::INT AS reg_dow,
       coalesce(month(utc), 0)::INT AS reg_month,
       coalesce(hour(utc) <= 5, false)::INT AS reg_night,
       coalesce(gender = 'male', false)::INT AS gender_enc,
       CASE traffic_type WHEN 'organic' THEN 0 WHEN 'ppc' THEN 1 WHEN 'cpa' THEN 2 WHEN 'remarketing' THEN 3
           ELSE 4 END AS traffic_enc
FROM (SELECT *, make_timestamp(epoch_us(timestamp_reg)) AS utc FROM users)
