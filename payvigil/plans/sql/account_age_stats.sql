SELECT id_user,
       coalesce(min(age), 0) AS first_tx_h,
       coalesce(max(age), 0) AS last_tx_h,
       coalesce(avg(age), 0) AS h_reg_mean,
       coalesce(stddev_samp(age), 0) AS h_reg_std,
       coalesce((epoch_us(max(utc)) - epoch_us(min(utc))) / 3.6e9, 0) AS tx_span_h,
       count(*) / greatest(tx_span_h, 0.01) AS tx_per_hour
FROM {{user_attempts}}
GROUP BY id_user
