SELECT id_user,
       length(name)::INT AS email_len,
       len(regexp_extract_all(name, '\p{Nd}'))::INT AS email_ndigits,
       (email_ndigits > 0)::INT AS email_has_num,
       contains(name, '_')::INT AS email_has_uscore,
       email_ndigits / greatest(email_len, 1) AS email_digit_ratio,
       CASE string_split(email, '@')[2]
           WHEN 'plumpost.example' THEN 0 WHEN 'yarrowmail.example' THEN 1 WHEN 'oxbowbox.example' THEN 2
           WHEN 'heronmail.example' THEN 3 WHEN 'ivorysky.example' THEN 4 WHEN 'pikevault.example' THEN 5
           ELSE 6 END AS prov_enc
FROM (SELECT *, split_part(coalesce(email, ''), '@', 1) AS name FROM users)
