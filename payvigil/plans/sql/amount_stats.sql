WITH centred AS (
    SELECT *, amount - avg(amount) OVER (PARTITION BY id_user) AS deviation FROM {{user_attempts}}
)
SELECT id_user,
       coalesce(avg(amount), 0) AS amt_mean,
       coalesce(max(amount), 0) AS amt_max,
       coalesce(min(amount), 0) AS amt_min,
       coalesce(sum(amount), 0) AS amt_sum,
       amt_max - amt_min AS amt_range,
       coalesce(stddev_samp(amount), 0) AS amt_std,
       coalesce(quantile_cont(amount, 0.5), 0) AS amt_median,
       coalesce(quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25), 0) AS amt_iqr,
       CASE WHEN count(amount) > 2 AND amt_range > 0
            THEN sum(pow(deviation, 3)) / pow(amt_std, 3) * count(amount) / (count(amount) - 1) / (count(amount) - 2)
            ELSE 0 END AS amt_skew,
       count(DISTINCT amount) AS unique_amounts,
       coalesce(sum(amount) FILTER (status = 'success'), 0) AS succ_amt_sum,
       coalesce(avg(amount) FILTER (status = 'success'), 0) AS succ_amt_mean,
       coalesce(sum(amount) FILTER (status = 'fail'), 0) AS fail_amt_sum,
       coalesce(avg(amount) FILTER (status = 'fail'), 0) AS fail_amt_mean,
       amt_std / greatest(amt_mean, 0.01) AS amt_cv,
       amt_sum / greatest(count(DISTINCT card), 1) AS amt_per_card
FROM centred
GROUP BY id_user
