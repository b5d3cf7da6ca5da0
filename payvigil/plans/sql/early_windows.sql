SELECT id_user,
       count(*) FILTER (age <= 1) AS ew1_count,
       count(*) FILTER (age <= 1 AND status = 'fail') AS ew1_fails,
       count(DISTINCT card) FILTER (age <= 1) AS ew1_cards,
       count(DISTINCT card_holder) FILTER (age <= 1) AS ew1_holders,
       count(*) FILTER (age <= 1 AND status = 'fail' AND transaction_type = 'card_init') AS ew1_init_fail,
       count(*) FILTER (age <= 6) AS ew6_count,
       count(*) FILTER (age <= 6 AND status = 'fail') AS ew6_fails,
       count(DISTINCT card) FILTER (age <= 6) AS ew6_cards,
       count(DISTINCT card_holder) FILTER (age <= 6) AS ew6_holders,
       count(*) FILTER (age <= 6 AND status = 'fail' AND transaction_type = 'card_init') AS ew6_init_fail,
       count(*) FILTER (age <= 24) AS ew24_count,
       count(*) FILTER (age <= 24 AND status = 'fail') AS ew24_fails,
       count(DISTINCT card) FILTER (age <= 24) AS ew24_cards,
       count(DISTINCT card_holder) FILTER (age <= 24) AS ew24_holders,
       count(*) FILTER (age <= 24 AND status = 'fail' AND transaction_type = 'card_init') AS ew24_init_fail,
       count(*) FILTER (age <= 72) AS ew72_count,
       count(*) FILTER (age <= 72 AND status = 'fail') AS ew72_fails,
       count(DISTINCT card) FILTER (age <= 72) AS ew72_cards,
       count(DISTINCT card_holder) FILTER (age <= 72) AS ew72_holders,
       count(*) FILTER (age <= 168) AS ew168_count,
       count(*) FILTER (age <= 168 AND status = 'fail') AS ew168_fails,
       count(DISTINCT card) FILTER (age <= 168) AS ew168_cards,
       count(DISTINCT card_holder) FILTER (age <= 168) AS ew168_holders,
       ew24_fails * count(DISTINCT card) AS ew24_fails_x_cards,
       ew1_fails / greatest(ew1_count, 1) AS ew1_fail_rate,
       ew1_cards / greatest(ew1_count, 1) AS ew1_cards_rate,
       ew1_init_fail / greatest(ew1_count, 1) AS ew1_init_fail_rate,
       ew6_fails / greatest(ew6_count, 1) AS ew6_fail_rate,
       ew6_cards / greatest(ew6_count, 1) AS ew6_cards_rate,
       ew6_init_fail / greatest(ew6_count, 1) AS ew6_init_fail_rate,
       ew24_fails / greatest(ew24_count, 1) AS ew24_fail_rate,
       ew24_cards / greatest(ew24_count, 1) AS ew24_cards_rate,
       ew24_init_fail / greatest(ew24_count, 1) AS ew24_init_fail_rate,
       ew72_fails / greatest(ew72_count, 1) AS ew72_fail_rate,
       ew72_cards / greatest(ew72_count, 1) AS ew72_cards_rate,
       ew168_fails / greatest(ew168_count, 1) AS ew168_fail_rate,
       ew168_cards / greatest(ew168_count, 1) AS ew168_cards_rate
FROM {{user_attempts}}
GROUP BY id_user
