SELECT id_user, ew24_count, ew24_fails, ew24_init_fail, ew24_cards, ew24_holders
FROM {{early_windows}}
WHERE ew24_count > 0
