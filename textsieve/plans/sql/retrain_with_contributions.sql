WITH ${merged_corpus},
${old_against_new}
SELECT * FROM old_against_new
