WITH dominant AS (
    SELECT id_user, card_holder
    FROM attempts
    WHERE card_holder IS NOT NULL
    GROUP BY id_user, card_holder
    QUALIFY row_number() OVER (PARTITION BY id_user ORDER BY count(*) DESC, card_holder) = 1
), folded AS (
    SELECT id_user,
           coalesce(card_holder, '') AS dominant_holder,
           lower(dominant_holder) AS name,
           regexp_replace(lower(split_part(coalesce(email, ''), '@', 1)), '[^a-z]', '', 'g') AS letters,
           regexp_extract_all(name, '[^\t-\r\x{85}\p{Z}]{3,}') AS words
    FROM users LEFT JOIN dominant USING (id_user)
)
SELECT id_user, dominant_holder,
       (length(letters) >= 3 AND length(name) >= 3
        AND (contains(name, left(letters, 5)) OR len([word FOR word IN words IF contains(letters, word)]) > 0)
       )::INT AS email_holder_match
FROM folded
