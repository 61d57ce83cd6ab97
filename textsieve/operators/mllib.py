"""Convert models to and from standard MLlib pipelines."""

import itertools
import string
from collections.abc import Iterator

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IDFModel,
    SQLTransformer,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession

from textsieve.functions.labels import CLASSES
from textsieve.functions.text import SYMBOLS
from textsieve.operators.classifier import SpamModel, predict, prepare_messages
from textsieve.operators.features import Featurizer
from textsieve.runtime import dataframe_from_columns, dataframe_from_rows
from textsieve.sources.folders import exists

EXPECTED_STAGES = (Tokenizer, StopWordsRemover, HashingTF, IDFModel, NaiveBayesModel)

# SQL version of normalize_text that can be saved in a pipeline. Treats null as an empty string.
NORMALIZING_SQL = rf"""
    SELECT *, regexp_replace(
        lower(trim(regexp_replace(coalesce(text, ''), r'{SYMBOLS}', ' '))), r'\s+', ' '
    ) AS normalized
    FROM __THIS__
"""


class UnsupportedPipelineError(ValueError):
    """Raised when a pipeline is missing or would score differently after conversion."""


def load_mllib(spark: SparkSession, path: str) -> SpamModel:
    """Load the pipeline at ``path``, convert it with :func:`from_mllib` and verify its scores.

    Scoring sample texts catches differences that the parameters do not expose, such as the hash
    function of an older Spark version.
    """
    if not exists(spark, f"{path}/metadata") or not exists(spark, f"{path}/stages"):
        raise UnsupportedPipelineError(f"There is no saved MLlib pipeline at {path}")
    try:
        pipeline = PipelineModel.load(path)
    except (Py4JJavaError, PySparkException) as error:
        raise UnsupportedPipelineError(
            f"{path} is not a whole, fitted MLlib pipeline"
        ) from error
    model = from_mllib(pipeline)
    require_same_scores(spark, pipeline, model)
    return model


def require_same_scores(
    spark: SparkSession, pipeline: PipelineModel, model: SpamModel
) -> None:
    """Check that log-odds match on varied token lengths, stop words and whitespace edge cases."""
    prefixes = itertools.accumulate(string.ascii_lowercase + string.digits)
    sample_texts = [
        " ".join(prefixes),
        " ".join(model.featurizer.stop_words),
        "",
        "\ta a\n",
    ]
    sample_df = prepare_messages(
        dataframe_from_rows(spark, [(text,) for text in sample_texts], "text string")
    )
    *feature_stages, nb_model = pipeline.stages
    scored_df = predict(model, sample_df).select("text", "margin")
    scored_df = scored_df.toDF(_get_input_column(feature_stages[0]), "_adopted_margin")
    features_df = PipelineModel(feature_stages).transform(scored_df)
    for features, margin in features_df.select(
        _get_input_column(nb_model), "_adopted_margin"
    ).collect():
        ham_score, spam_score = nb_model.predictRaw(features)
        if not np.isclose(margin, spam_score - ham_score):
            raise UnsupportedPipelineError(
                "The pipeline splits or hashes texts in another way"
            )


def _get_input_column(stage: Transformer) -> str | None:
    """Return the stage's input column, or None if it has no input or multiple inputs."""
    param_name = "featuresCol" if stage.hasParam("featuresCol") else "inputCol"
    return stage.getOrDefault(param_name) if stage.isDefined(param_name) else None


def _column_chain_errors(stages: list[Transformer]) -> Iterator[str]:
    """Yield errors if the stages do not chain from a single text column to the classifier."""
    if _get_input_column(stages[0]) is None:
        yield "Tokenizer reads no column"
    seen_cols = [_get_input_column(stages[0])]
    for upstream, downstream in itertools.pairwise(stages):
        output_col = upstream.getOutputCol()
        input_col = _get_input_column(downstream)
        if output_col in seen_cols:
            yield f"{type(upstream).__name__} overwrites the column {output_col!r}"
        if input_col != output_col:
            names = (
                type(downstream).__name__,
                input_col,
                output_col,
                type(upstream).__name__,
            )
            yield "{} reads {!r} instead of {!r}, which {} writes".format(*names)
        seen_cols.append(output_col)


def _model_errors(
    hashing_tf: HashingTF, idf: IDFModel, nb_model: NaiveBayesModel
) -> Iterator[str]:
    if hashing_tf.getBinary():
        yield "HashingTF marks tokens instead of counting them"
    if (nb_model.getModelType(), nb_model.numClasses) != ("multinomial", len(CLASSES)):
        model_type = f"{nb_model.numClasses}-class {nb_model.getModelType()}"
        yield f"naive Bayes is {model_type} instead of two-class multinomial"
    if nb_model.isSet(nb_model.thresholds):
        yield "naive Bayes has class thresholds"
    if (
        len(
            set(
                feature_dims := (
                    hashing_tf.getNumFeatures(),
                    len(idf.idf),
                    nb_model.numFeatures,
                )
            )
        )
        > 1
    ):
        yield "HashingTF has {} buckets, IDF {} and naive Bayes {}".format(
            *feature_dims
        )
    if not np.isfinite(nb_model.theta.toArray()).all():
        yield "naive Bayes has infinite weights, as it gets without smoothing"


def from_mllib(pipeline: PipelineModel) -> SpamModel:
    """Convert a fitted Tokenizer, StopWordsRemover, HashingTF, IDF and NaiveBayes pipeline.

    Each stage must read the previous stage's output. Validation errors are reported together.
    """
    if tuple(map(type, pipeline.stages)) != EXPECTED_STAGES:
        expected = ", ".join(stage.__name__ for stage in EXPECTED_STAGES)
        actual = ", ".join(type(stage).__name__ for stage in pipeline.stages)
        raise UnsupportedPipelineError(
            f"Expected exactly the stages {expected}, not {actual}"
        )
    _, remover, hashing_tf, idf, nb_model = pipeline.stages
    if errors := [
        *_column_chain_errors(pipeline.stages),
        *_model_errors(hashing_tf, idf, nb_model),
    ]:
        raise UnsupportedPipelineError(
            f"The pipeline is built differently: {'; '.join(errors)}"
        )
    stop_words = remover.getStopWords()
    if not remover.getCaseSensitive():
        stop_words = [word.lower() for word in stop_words]
    return SpamModel(
        featurizer=Featurizer(hashing_tf.getNumFeatures(), tuple(stop_words)),
        idf=idf.idf.toArray(),
        log_prior=nb_model.pi.toArray(),
        log_likelihood=np.ascontiguousarray(nb_model.theta.toArray()),
        training_rows=idf.numDocs,
    )


def to_mllib(spark: SparkSession, model: SpamModel) -> PipelineModel:
    """Export ``model`` as an equivalent pipeline that scores raw ``text`` without this library.

    MLlib does not allow setting naive Bayes parameters directly. They are reproduced by an
    unsmoothed fit on one row per class, with the prior as weight and the likelihoods as features.
    """
    columns = {
        "label": list(CLASSES),
        "weight": np.exp(model.log_prior),
        "features": list(np.exp(model.log_likelihood)),
    }
    training_df = dataframe_from_columns(
        spark, columns, "label int, weight double, features array<double>"
    )
    nb_model = NaiveBayes(smoothing=0.0, weightCol="weight").fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    featurizer = model.featurizer
    return PipelineModel(
        [
            SQLTransformer(statement=NORMALIZING_SQL),
            Tokenizer(inputCol="normalized", outputCol="words"),
            StopWordsRemover(
                inputCol="words",
                outputCol="tokens",
                stopWords=list(featurizer.stop_words),
            ),
            HashingTF(
                inputCol="tokens", outputCol="tf", numFeatures=featurizer.num_features
            ),
            ElementwiseProduct(
                inputCol="tf", outputCol="features", scalingVec=Vectors.dense(model.idf)
            ),
            nb_model,
        ]
    )
