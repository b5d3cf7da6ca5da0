SELECT id_user,
       coalesce(max(reach), 0) AS max_card_n_users,
       coalesce(avg(reach), 0) AS mean_card_n_users,
       count(*) FILTER (reach >= 2) AS cards_shared_2plus,
       count(*) FILTER (reach >= 3) AS cards_shared_3plus,
       cards_shared_2plus / greatest(count(reach), 1) AS pct_shared_cards
FROM users LEFT JOIN (FROM {{user_links}} WHERE kind = 'card') USING (id_user)
GROUP BY id_user
