SELECT id_user,
       coalesce(avg(holder_len), 0) AS holder_len_mean,
       coalesce(stddev_samp(holder_len), 0) AS holder_len_std,
       coalesce(avg(holder_words), 0) AS holder_words_mean
FROM users LEFT JOIN {{enrich_attempts}} USING (id_user)
GROUP BY id_user
