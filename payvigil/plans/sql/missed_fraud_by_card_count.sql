WITH judged AS (
    SELECT is_fraud, u_cards, p1 > (SELECT threshold FROM {{evaluation_report}}) AS flagged
    FROM {{labelled_scores}} JOIN {{diversity_counts}} USING (id_user)
)
SELECT u_cards,
       count(*) AS n_users,
       count(*) FILTER (flagged AND is_fraud = 1) AS tp,
       count(*) FILTER (flagged AND is_fraud = 0) AS fp,
       count(*) FILTER (NOT flagged AND is_fraud = 1) AS fn,
       tp / greatest(tp + fn, 1) AS recall,
       fn / greatest(sum(count(*) FILTER (NOT flagged AND is_fraud = 1)) OVER (), 1) AS share_of_missed
FROM judged
GROUP BY u_cards
