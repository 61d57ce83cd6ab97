regexp_replace(
        lower(trim(regexp_replace(text, '[^a-zA-Z0-9 \t-\r]', ' ', 'g'), ' ')), '[ \t-\r]+', ' ', 'g'
    )
