"""Spam classifier: binary multinomial naive Bayes over TF-IDF features.

IDF is constant per bucket, so the per-class TF-IDF sums equal the IDF times the per-class term
counts. A single pass of :func:`~textsieve.operators.features.tally` therefore fits both the IDF
and the classifier, and multiple models can share that pass by aggregating its counts differently.
"""

import hashlib
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.labels import CLASSES, HAM, SPAM
from textsieve.functions.metrics import logistic
from textsieve.functions.text import normalize_text
from textsieve.operators.features import Featurizer, Tally, scale, tally, vector_sum
from textsieve.operators.relational import with_column_no_pushdown
from textsieve.runtime import dataframe_from_columns

SMOOTHING = 1.0


@dataclass(frozen=True, eq=False)
class SpamModel:
    """Featurizer, IDF weights and classifier parameters. Size depends only on the feature count.

    Models from :func:`train_classifiers` also hold ham and spam ``tallies``, which are not saved.
    """

    featurizer: Featurizer
    idf: np.ndarray
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    training_rows: int
    tallies: tuple[Tally, Tally] | None = None

    @property
    def log_ratio(self) -> np.ndarray:
        """The log-likelihood ratio of spam to ham for each bucket."""
        return self.log_likelihood[SPAM] - self.log_likelihood[HAM]

    @property
    def push(self) -> np.ndarray:
        """The per-token contribution to the spam log-odds for each bucket."""
        return self.idf * self.log_ratio

    @property
    def prior_margin(self) -> float:
        """The prior log-odds of spam, i.e. the margin of a text with no tokens."""
        return float(self.log_prior[SPAM] - self.log_prior[HAM])

    def fingerprint(self) -> str:
        """Return a short hash of the parameters, deterministic for the same training data."""
        digest = hashlib.sha256(repr((self.featurizer, self.training_rows)).encode())
        for values in (self.idf, self.log_prior, self.log_likelihood):
            digest.update(values.astype(np.float32).tobytes())
        return digest.hexdigest()[:16]

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters with one row per class and bucket."""
        num_features = self.featurizer.num_features
        columns = {
            "label": np.repeat(CLASSES, num_features),
            "bucket": np.tile(np.arange(num_features), len(CLASSES)),
            "idf": np.tile(self.idf, len(CLASSES)),
            "log_prior": np.repeat(self.log_prior, num_features),
            "log_likelihood": self.log_likelihood.ravel(),
        }
        schema = (
            "label int, bucket int, idf double, log_prior double, log_likelihood double"
        )
        return dataframe_from_columns(spark, columns, schema)


def fit_naive_bayes(
    ham: Tally, spam: Tally, featurizer: Featurizer, smoothing: float = SMOOTHING
) -> SpamModel:
    """Fit a model from per-class counts. Priors are also smoothed, so a class may be empty."""
    total = ham + spam
    idf = total.idf()
    class_sizes = np.array([ham.texts, spam.texts]) + smoothing
    feature_sums = np.stack([ham.tf, spam.tf]) * idf + smoothing
    return SpamModel(
        featurizer=featurizer,
        idf=idf,
        log_prior=np.log(class_sizes / class_sizes.sum()),
        log_likelihood=np.log(feature_sums / feature_sums.sum(axis=1, keepdims=True)),
        training_rows=total.texts,
    )


def require_both_classes(ham: Tally, spam: Tally) -> None:
    if not ham.texts or not spam.texts:
        raise ValueError(
            f"Training needs both classes, but found {ham.texts} ham and {spam.texts} spam texts"
        )


def train_classifier(
    training: DataFrame,
    featurizer: Featurizer | None = None,
    smoothing: float = SMOOTHING,
) -> SpamModel:
    """Fit a model to cleaned ``text`` and ``label`` rows, which must contain both classes."""
    return train_classifiers(training, ["label"], featurizer, smoothing)[0]


def train_classifiers(
    training: DataFrame,
    labels: Sequence[str],
    featurizer: Featurizer | None = None,
    smoothing: float = SMOOTHING,
    allow_missing_class: Sequence[str] = (),
    earlier: SpamModel | None = None,
) -> list[SpamModel]:
    """Fit one model per column in ``labels`` in a single pass, each on its labelled rows.

    To update an ``earlier`` model incrementally, ``training`` only needs the new and changed texts,
    each with the ``previous_label`` that model was trained on, or null for a new text.
    """
    featurizer = featurizer or Featurizer()
    if earlier and (earlier.tallies is None or earlier.featurizer != featurizer):
        raise ValueError(
            "An earlier model must have its tallies, and the same featurizer"
        )
    group_cols = [*labels, "previous_label"] if earlier else labels
    tallies = tally(featurizer.counts(training), group_cols, featurizer.num_features)
    empty = Tally.empty(featurizer.num_features)
    models = []

    def total(col_index: int, label: int) -> Tally:
        return sum(
            (counts for key, counts in tallies.items() if key[col_index] == label),
            empty,
        )

    base = [
        earlier.tallies[label] - total(-1, label) if earlier else empty
        for label in CLASSES
    ]
    for col_index, name in enumerate(labels):
        ham, spam = (base[label] + total(col_index, label) for label in CLASSES)
        if name not in allow_missing_class:
            require_both_classes(ham, spam)
        model = fit_naive_bayes(ham, spam, featurizer, smoothing)
        models.append(replace(model, tallies=(ham, spam)))
    return models


def predicted_class(margin: Column | str) -> Column:
    """Convert spam log-odds to a class label. Ties are classified as ham."""
    return F.greatest(F.signum(margin), F.lit(0.0)).cast("int")


def with_margin(
    counts: DataFrame, model: SpamModel, output: str = "margin", vector: str = "tf"
) -> DataFrame:
    """Add the spam log-odds to rows that already have term frequency vectors."""
    weighted = scale(counts, model.push, "_pushes", vector)
    margin = vector_sum("_pushes") + model.prior_margin
    return with_column_no_pushdown(weighted, output, margin).drop("_pushes")


def with_routed_margin(
    counts: DataFrame,
    models: Mapping[Hashable, SpamModel],
    route_col: str,
    output: str = "margin",
    vector: str = "tf",
) -> DataFrame:
    """Add the spam log-odds from the model selected by each row's ``route_col`` value."""
    margins = []
    weighted_cols = [f"_pushes_{index}" for index in range(len(models))]
    for name, (key, model) in zip(weighted_cols, models.items()):
        counts = scale(counts, model.push, name, vector)
        margins.append(
            F.when(F.col(route_col) == key, vector_sum(name) + model.prior_margin)
        )
    margin = F.coalesce(*margins, F.lit(None).cast("double"))
    return with_column_no_pushdown(counts, output, margin).drop(*weighted_cols)


def predict(model: SpamModel, cleaned: DataFrame) -> DataFrame:
    """Add ``margin``, the log-odds of spam, and ``prediction`` to normalised texts."""
    counts = model.featurizer.counts(cleaned, output="_tf")
    scored = with_margin(counts, model, vector="_tf").drop("_tf")
    return scored.withColumn("prediction", predicted_class("margin"))


def predict_with_scores(model: SpamModel, cleaned: DataFrame) -> DataFrame:
    """Like :func:`predict`, but also add each class's joint log-likelihood."""
    scored = model.featurizer.counts(cleaned, output="_tf")
    for label, output in ((HAM, "ham_score"), (SPAM, "spam_score")):
        scored = scale(scored, model.idf * model.log_likelihood[label], "_terms", "_tf")
        score = vector_sum("_terms") + float(model.log_prior[label])
        scored = with_column_no_pushdown(scored, output, score).drop("_terms")
    scored = scored.drop("_tf").withColumn(
        "margin", F.col("spam_score") - F.col("ham_score")
    )
    return scored.withColumn("prediction", predicted_class("margin"))


def with_model_margins(
    models: Mapping[int, SpamModel], cleaned: DataFrame
) -> DataFrame:
    """Add ``margin_<key>`` for each model, hashing texts once per distinct featurizer."""
    for featurizer in dict.fromkeys(model.featurizer for model in models.values()):
        cleaned = featurizer.counts(cleaned, output="_tf")
        for key, model in models.items():
            if model.featurizer == featurizer:
                cleaned = with_margin(cleaned, model, f"margin_{key}", "_tf")
        cleaned = cleaned.drop("_tf")
    return cleaned


def predict_with_models(
    models: Mapping[int, SpamModel], cleaned: DataFrame
) -> DataFrame:
    """Add ``prediction_<key>`` for each model."""
    predictions = {
        f"prediction_{key}": predicted_class(f"margin_{key}") for key in models
    }
    scored = with_model_margins(models, cleaned).withColumns(predictions)
    return scored.drop(*(f"margin_{key}" for key in models))


def prepare_messages(messages: DataFrame) -> DataFrame:
    """Normalise ``text`` as in training, but keep all rows and treat nulls as empty strings."""
    return messages.withColumn("text", normalize_text(F.coalesce("text", F.lit(""))))


def classify_messages(
    model: SpamModel, messages: DataFrame, normalize: bool = True
) -> DataFrame:
    """Add ``margin``, ``prediction`` and ``spam_probability`` to raw batch or streaming messages.

    ``normalize=False`` only lowercases and splits the text, unlike the preprocessing in training.
    """
    raw_df = messages.withColumn("_raw_text", F.col("text"))
    prepared = prepare_messages(raw_df) if normalize else raw_df.fillna("", ["text"])
    counts = model.featurizer.counts(prepared, normalize, "_tf")
    margin = F.col("margin")
    new_cols = {
        "prediction": predicted_class(margin),
        "spam_probability": logistic(margin),
    }
    scored = with_margin(counts, model, vector="_tf")
    return scored.withColumns({"text": F.col("_raw_text"), **new_cols}).drop(
        "_tf", "_raw_text"
    )
