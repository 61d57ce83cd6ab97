coalesce(regexp_matches(label::VARCHAR, 'spam|1'), false)::INT
