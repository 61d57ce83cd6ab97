WITH ${contributions}
SELECT contribution_id, text, raw_label AS label FROM clean_contributions
