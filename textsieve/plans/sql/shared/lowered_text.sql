-- DuckDB maps case letter by letter, so the two rules of full lower-casing come first.
    lower(regexp_replace(
        replace(text, chr(304), 'i' || chr(775)), '(\pL\pM*)\x{3A3}(\PL|$)', '\1' || chr(962) || '\2', 'g'
    ))
