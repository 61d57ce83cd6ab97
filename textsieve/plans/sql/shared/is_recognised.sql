coalesce(label IN ('spam', 'ham', '1', '0'), false)
