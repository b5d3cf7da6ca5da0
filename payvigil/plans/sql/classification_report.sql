WITH matrix AS (
    SELECT unnest(['Legit', 'Fraud']) AS row_name,
           unnest([tn, fn]) AS predicted_legit,
           unnest([fp, tp]) AS predicted_fraud,
           unnest([tn, tp]) AS hits,
           unnest([tn + fn, tp + fp]) AS predicted,
           (tp + tn) / greatest(n_users, 1) AS accuracy
    FROM {{evaluation_report}}
), classes AS (
    SELECT row_name, predicted_legit + predicted_fraud AS support, predicted_legit, predicted_fraud,
           hits / greatest(predicted, 1) AS precision,
           hits / greatest(support, 1) AS recall,
           2 * hits / greatest(predicted + support, 1) AS f1,
           accuracy
    FROM matrix
)
FROM classes
UNION ALL
SELECT average, sum(support)::BIGINT, sum(predicted_legit)::BIGINT, sum(predicted_fraud)::BIGINT,
       sum(weight * COLUMNS(['precision', 'recall', 'f1'])) / greatest(sum(weight), 1), max(accuracy)
FROM (SELECT *, unnest(['macro avg', 'weighted avg']) AS average, unnest([1, support]) AS weight FROM classes)
GROUP BY average
