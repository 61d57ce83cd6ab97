WITH ${sources},
${contributions},
usable AS (
    SELECT contribution_id, submitted.label <> known.label AS contradicted
    FROM clean_contributions submitted LEFT JOIN source_corpus known USING (text)
    WHERE recognised
)
SELECT
    contributor, count(DISTINCT dataset_id) AS datasets, count(*) AS n_rows,
    count(usable.contribution_id) AS usable_rows, count(contradicted) AS checked_rows,
    count(*) FILTER (contradicted) AS contradicted_rows,
    1 - contradicted_rows / nullif(checked_rows, 0) AS agreement
FROM contributions LEFT JOIN usable USING (contribution_id)
GROUP BY contributor
