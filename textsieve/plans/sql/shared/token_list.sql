CASE
        WHEN regexp_full_match(text, '[ \t-\r]+') THEN []
        ELSE regexp_split_to_array(regexp_replace(text, '[ \t-\r]+$', ''), '[ \t-\r]')
    END
