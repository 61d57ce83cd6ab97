WITH ${source_holdout}
SELECT text, label, ham_score, spam_score, prediction FROM holdout
