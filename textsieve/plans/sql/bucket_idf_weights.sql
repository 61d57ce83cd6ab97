WITH ${source_holdout}
SELECT bucket, df, idf FROM weights
