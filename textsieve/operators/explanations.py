"""Model explanations that map hash buckets back to terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.classifier import SpamModel, predict
from textsieve.operators.features import Featurizer
from textsieve.operators.relational import top_k, top_k_per_group
from textsieve.runtime import dataframe_from_columns

# Round scores before ranking so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 6


def _with_weights(model: SpamModel, terms: DataFrame, term_col: str) -> DataFrame:
    """Add the ``log_ratio`` and ``push`` weights of each term's bucket."""
    columns = {
        "bucket": range(model.featurizer.num_features),
        "log_ratio": model.log_ratio,
        "push": model.push,
    }
    schema = "bucket int, log_ratio double, push double"
    weights = dataframe_from_columns(terms.sparkSession, columns, schema)
    # Broadcast one row per bucket. A left join stops Catalyst from rehashing for a null check.
    return model.featurizer.locate(terms, term_col).join(
        F.broadcast(weights), "bucket", "left"
    )


def bucket_collisions(texts: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return the distinct term count and most frequent term for each non-empty bucket."""
    counts = (
        featurizer.terms(texts)
        .select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
    )
    return (
        featurizer.locate(counts)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_terms"),
            F.sum("count").alias("occurrences"),
            F.expr("min_by(term, struct(-count, term)) AS top_term"),
            F.expr("max(count) / sum(count) AS top_share"),
        )
    )


def strongest_spam_terms(
    model: SpamModel, texts: DataFrame, k: int, min_doc_freq: int
) -> DataFrame:
    """Return the top ``k`` terms by spam log ratio that occur in ``min_doc_freq`` or more texts."""
    terms = (
        model.featurizer.terms(texts)
        .select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") >= min_doc_freq)
    )
    order = [F.round("log_ratio", RANKING_DECIMALS).desc(), F.asc("term")]
    top_terms = top_k(_with_weights(model, terms, "term"), order, k)
    return top_terms.select("term", "rank", "n_texts", "log_ratio")


def explain_spam_predictions(
    model: SpamModel, messages: DataFrame, key_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` contributing tokens for each normalised message predicted as spam.

    Every step groups by ``key_col``, so input already partitioned by it is not shuffled again.
    """
    spam = model.featurizer.terms(predict(model, messages).filter("prediction = 1"))
    tokens = (
        spam.select(key_col, F.explode("terms").alias("token"))
        .groupBy(key_col, "token")
        .count()
    )
    attributions = _with_weights(model, tokens, "token").withColumn(
        "push", F.expr("count * push")
    )
    order = [F.round("push", RANKING_DECIMALS).desc(), F.asc("token")]
    top_tokens = top_k_per_group(attributions, [key_col], order, k)
    return top_tokens.filter("push > 0").select(key_col, "token", "push")


def confident_errors(model: SpamModel, holdout: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` misclassified texts with the largest absolute margin per true class."""
    errors = predict(model, holdout).filter("prediction <> label")
    order = [F.round(F.abs("margin"), RANKING_DECIMALS).desc(), F.asc("text")]
    return top_k_per_group(errors, ["label"], order, k).select(
        "text", "label", "rank", "margin"
    )
