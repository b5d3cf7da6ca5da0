WITH repeats AS (
    SELECT id_user, amount, count(amount) OVER same AS uses, count(amount) FILTER (status = 'fail') OVER same AS fails
    FROM {{user_attempts}}
    WINDOW same AS (PARTITION BY id_user, amount)
)
SELECT id_user,
       max(uses) AS max_same_amt,
       max(fails) AS max_same_amt_fails,
       count(*) FILTER (amount < 5) / count(*) AS small_amt_ratio,
       count(*) FILTER (amount < 1) / count(*) AS tiny_amt_ratio
FROM repeats
GROUP BY id_user
