"""Jobs that expose each stage of the TF-IDF feature pipeline as a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.hashing import is_training
from textsieve.functions.text import normalized_tokens
from textsieve.operators import features
from textsieve.operators.cleaning import normalize
from textsieve.operators.explanations import bucket_collisions
from textsieve.operators.features import Featurizer, Tally
from textsieve.plans import inputs
from textsieve.runtime import dataframe_from_columns


def _load_contributed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(
        inputs.read_text_table(spark, data_dir, "contributions").filter(
            "text IS NOT NULL"
        )
    )


def _fit_training_idf(spark: SparkSession, data_dir: str) -> Tally:
    train_corpus = inputs.build_source_corpus(spark, data_dir).filter(is_training())
    return features.fit_idf(train_corpus, Featurizer())


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document's raw text and split it on whitespace."""
    documents = inputs.read_text_table(spark, data_dir, "documents").filter(
        "text IS NOT NULL"
    )
    return features.tokenize(documents).selectExpr(
        "doc_id", "tokens", "size(tokens) AS n_tokens"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each contribution's tokens and count the removals."""
    tokenized = _load_contributed_texts(spark, data_dir).withColumn(
        "tokens", normalized_tokens("text")
    )
    filtered = features.drop_stop_words(
        tokenized.withColumn("n_tokens", F.size("tokens"))
    )
    return filtered.selectExpr(
        "contribution_id", "tokens", "n_tokens - size(tokens) AS n_removed"
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contribution's term frequency per non-empty hash bucket."""
    counts = Featurizer().counts(_load_contributed_texts(spark, data_dir))
    entries = features.vector_entries(counts, "tf", ["contribution_id"])
    return entries.selectExpr("contribution_id", "bucket", "bigint(value) AS tf")


def bucket_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hash bucket's document frequency and IDF weight on the training set."""
    train_stats = _fit_training_idf(spark, data_dir)
    columns = {
        "bucket": range(len(train_stats.df)),
        "df": train_stats.df,
        "idf": train_stats.idf(),
    }
    return dataframe_from_columns(spark, columns, "bucket int, df bigint, idf double")


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contribution's TF-IDF features, with IDF fitted on the training set."""
    counts = Featurizer().counts(_load_contributed_texts(spark, data_dir))
    tfidf = features.apply_tfidf(counts, _fit_training_idf(spark, data_dir).idf())
    entries = features.vector_entries(tfidf, "features", ["contribution_id"])
    return entries.withColumnRenamed("value", "weight")


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of corpus terms and the dominant term in each hash bucket."""
    return bucket_collisions(inputs.build_source_corpus(spark, data_dir), Featurizer())
