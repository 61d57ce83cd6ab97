"""Hashed bag-of-words features and the additive statistics used to fit models."""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions.text import (
    english_stop_words,
    normalized_tokens,
    raw_tokens,
    remove_words,
)

NUM_FEATURES = 10_000

# Sentinel bucket in which bucket_totals reports each group's total text count.
TEXTS_BUCKET = -1


@dataclass(frozen=True)
class Featurizer:
    """Convert text to a sparse term frequency vector. Saved with every model."""

    num_features: int = NUM_FEATURES
    stop_words: tuple[str, ...] = field(default_factory=english_stop_words)

    def tokens(
        self, df: DataFrame, normalized: bool = True, output: str = "tokens"
    ) -> DataFrame:
        """Tokenise ``text`` and remove stop words. ``text`` must not be null."""
        tokenizer = normalized_tokens if normalized else raw_tokens
        tokenized = df.withColumn(output, tokenizer("text"))
        return tokenized.withColumn(output, remove_words(output, self.stop_words))

    def terms(self, df: DataFrame) -> DataFrame:
        """Split normalised ``text`` into ``terms``, dropping empty tokens and stop words.

        Null text yields null terms.
        """
        tokenized = df.withColumn("terms", F.split("text", " "))
        return tokenized.withColumn(
            "terms", remove_words("terms", ("", *self.stop_words))
        )

    def counts(
        self, df: DataFrame, normalized: bool = True, output: str = "tf"
    ) -> DataFrame:
        """Add the hashed term frequency vector."""
        tokenized = self.tokens(df, normalized, "_tokens")
        return hashing_tf(tokenized, self.num_features, "_tokens", output).drop(
            "_tokens"
        )

    def locate(self, df: DataFrame, term_col: str = "term") -> DataFrame:
        """Add the hash ``bucket`` of the single term in ``term_col``."""
        with_array = df.withColumn("_term", F.array(term_col))
        hashed = hashing_tf(with_array, self.num_features, "_term", "_at")
        return hashed.withColumn("bucket", F.unwrap_udt("_at")["indices"][0]).drop(
            "_term", "_at"
        )


def tokenize(df: DataFrame) -> DataFrame:
    """Add ``tokens`` by lowercasing the raw ``text`` and splitting on each whitespace character."""
    return df.withColumn("tokens", raw_tokens("text"))


def drop_stop_words(
    df: DataFrame, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """Remove stop words from lowercase ``tokens``, using MLlib's English list by default."""
    words = english_stop_words() if stop_words is None else stop_words
    return df.withColumn("tokens", remove_words("tokens", words))


def hashing_tf(
    df: DataFrame,
    num_features: int = NUM_FEATURES,
    tokens_col: str = "tokens",
    output: str = "tf",
) -> DataFrame:
    """Count tokens per hash bucket. There is no vocabulary, so no state grows with the data."""
    return HashingTF(
        inputCol=tokens_col, outputCol=output, numFeatures=num_features
    ).transform(df)


def scale(
    df: DataFrame, weights: np.ndarray, output: str, vector: str = "tf"
) -> DataFrame:
    """Multiply a sparse vector element-wise by ``weights``, keeping explicit zero entries."""
    product = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol=vector, outputCol=output
    )
    return product.transform(df)


def vector_sum(vector: str) -> Column:
    values = F.unwrap_udt(vector)["values"]
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def vector_entries(df: DataFrame, vector: str, id_cols: Sequence[str]) -> DataFrame:
    """Explode a sparse vector into rows of ``id_cols``, ``bucket`` and ``value``."""
    sparse = df.select(*id_cols, F.unwrap_udt(vector).alias("_sparse"))
    entries = sparse.select(
        *id_cols,
        "_sparse.values",
        F.posexplode("_sparse.indices").alias("_position", "bucket"),
    )
    return entries.selectExpr(*id_cols, "bucket", "values[_position] AS value")


def bucket_totals(
    counts: DataFrame, by: Sequence[str] = (), vector: str = "tf"
) -> DataFrame:
    """Compute term (``tokens``) and document (``texts``) frequency per group and non-empty bucket.

    An extra :data:`TEXTS_BUCKET` row holds each group's total text count. Each task shuffles at
    most one row per group and bucket, regardless of input size.
    """
    sparse = counts.select(*by, F.unwrap_udt(vector).alias("_sparse"))
    entries = sparse.selectExpr(
        *by,
        "_sparse.values",
        f"posexplode(concat(_sparse.indices, array({TEXTS_BUCKET}))) AS (_position, bucket)",
    )
    return entries.groupBy(*by, "bucket").agg(
        F.expr("coalesce(sum(CAST(get(values, _position) AS BIGINT)), 0) AS tokens"),
        F.expr("count(*) AS texts"),
    )


@dataclass(frozen=True, eq=False)
class Tally:
    """Sufficient statistics for training on a set of texts. Additive across disjoint sets."""

    texts: int
    tf: np.ndarray
    df: np.ndarray

    @classmethod
    def empty(cls, num_features: int) -> "Tally":
        return cls(
            0, np.zeros(num_features, np.int64), np.zeros(num_features, np.int64)
        )

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(self.texts + other.texts, self.tf + other.tf, self.df + other.df)

    def __sub__(self, other: "Tally") -> "Tally":
        return Tally(self.texts - other.texts, self.tf - other.tf, self.df - other.df)

    def idf(self) -> np.ndarray:
        """Return each bucket's inverse document frequency."""
        return np.log((self.texts + 1) / (self.df + 1))


def tally(
    counts: DataFrame, by: Sequence[str], num_features: int, vector: str = "tf"
) -> dict[tuple[Hashable, ...], Tally]:
    """Compute one :class:`Tally` per group in a single pass. Missing groups default to empty.

    Each tally is as large as a model, so ``by`` must have low cardinality: classes, folds or weeks.
    """
    return collect_tallies(bucket_totals(counts, by, vector), by, num_features)


def collect_tallies(
    totals: DataFrame, by: Sequence[str], num_features: int
) -> dict[tuple[Hashable, ...], Tally]:
    """Collect the output of :func:`bucket_totals` to the driver as one :class:`Tally` per group."""
    table = totals.select(*by, "bucket", "tokens", "texts").toArrow()
    columns = ("bucket", "tokens", "texts")
    groups = table.group_by(list(by)).aggregate([(name, "list") for name in columns])
    tallies = defaultdict(lambda: Tally.empty(num_features))
    for row in range(groups.num_rows):
        bucket, tokens, texts = (
            groups[f"{name}_list"][row].values.to_numpy() for name in columns
        )
        # Allocate an extra trailing element for TEXTS_BUCKET (index -1).
        tf, df = np.zeros((2, num_features + 1), np.int64)
        tf[bucket], df[bucket] = tokens, texts
        key = tuple(groups[name][row].as_py() for name in by)
        tallies[key] = Tally(int(df[-1]), tf[:-1], df[:-1])
    return tallies


def fit_idf(texts: DataFrame, featurizer: Featurizer) -> Tally:
    """Compute the tally of normalised ``texts``. Use its ``idf()`` to weight other datasets."""
    counts = featurizer.counts(texts).withColumn("_all", F.lit(True))
    return tally(counts, ["_all"], featurizer.num_features)[(True,)]


def apply_tfidf(counts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Add TF-IDF ``features`` (``tf`` times ``idf``), without length normalisation."""
    return scale(counts, idf, "features")
