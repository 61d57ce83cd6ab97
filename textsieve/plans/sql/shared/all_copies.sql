${sources},
${reviewed_contributions},
${confirmed},
copies AS (
    SELECT text, source AS origin, NULL::BIGINT AS dataset_id, label, false AS withdrawn
    FROM clean_sources
    UNION ALL SELECT text, 'contributions', dataset_id, label, withdrawn FROM reviewed_contributions
    UNION ALL SELECT text, 'inbox_messages', NULL, label, false FROM confirmed WHERE length(text) > 10
)
