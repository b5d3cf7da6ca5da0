WITH encoded AS (
    SELECT id_user, field,
           if(category IS NULL, prior,
              (coalesce(sum(is_fraud) OVER other_folds, 0) + 50 * prior) / (count(is_fraud) OVER other_folds + 50)
           ) AS rate
    FROM {{attempt_categories}} JOIN {{users_in_folds}} USING (id_user)
    WINDOW other_folds AS (
        PARTITION BY field, category ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT id_user,
       coalesce(avg(rate) FILTER (field = 'card_country'), 0) AS txte_card_country_mean,
       coalesce(max(rate) FILTER (field = 'card_country'), 0) AS txte_card_country_max,
       coalesce(avg(rate) FILTER (field = 'card_brand'), 0) AS txte_card_brand_mean,
       coalesce(max(rate) FILTER (field = 'card_brand'), 0) AS txte_card_brand_max,
       coalesce(avg(rate) FILTER (field = 'currency'), 0) AS txte_currency_mean,
       coalesce(max(rate) FILTER (field = 'currency'), 0) AS txte_currency_max,
       coalesce(avg(rate) FILTER (field = 'payment_country'), 0) AS txte_payment_country_mean,
       coalesce(max(rate) FILTER (field = 'payment_country'), 0) AS txte_payment_country_max
FROM users LEFT JOIN encoded USING (id_user)
GROUP BY id_user
