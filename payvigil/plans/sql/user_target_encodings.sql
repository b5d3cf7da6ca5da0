WITH keyed AS (
    SELECT id_user, is_fraud, fold, prior,
           unnest([1, 2, 3, 4, 5]) AS field,
           unnest([50, 50, 50, 50, 100]) AS m,
           unnest([
               reg_country,
               traffic_type,
               coalesce(string_split(email, '@')[2], 'unk'),
               gender || '_' || coalesce(traffic_type, 'unk'),
               coalesce(reg_country, 'unk') || '_' || coalesce(traffic_type, 'unk')
           ]) AS category
    FROM {{users_in_folds}}
), encoded AS (
    SELECT id_user, fold, field,
           if(category IS NULL, prior,
              (coalesce(sum(is_fraud) OVER other_folds, 0) + m * prior) / (count(is_fraud) OVER other_folds + m)
           ) AS rate
    FROM keyed
    WINDOW other_folds AS (
        PARTITION BY field, category ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT id_user, fold,
       max(rate) FILTER (field = 1) AS reg_country_te,
       max(rate) FILTER (field = 2) AS traffic_type_te,
       max(rate) FILTER (field = 3) AS domain_te,
       max(rate) FILTER (field = 4) AS gender_traffic_te,
       max(rate) FILTER (field = 5) AS country_traffic_te
FROM encoded
GROUP BY id_user, fold
