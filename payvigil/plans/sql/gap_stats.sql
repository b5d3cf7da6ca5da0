SELECT id_user,
       coalesce(min(gap), 0) AS tdiff_min,
       coalesce(avg(gap), 0) AS tdiff_mean,
       coalesce(stddev_samp(gap), 0) AS tdiff_std,
       coalesce(quantile_cont(gap, 0.5), 0) AS tdiff_median,
       coalesce(quantile_cont(gap, 0.1), 0) AS tdiff_q10
FROM {{user_attempts}}
GROUP BY id_user
