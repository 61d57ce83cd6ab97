WITH ${source_holdout}
${parameters}
