"""Tests for the classifier against worked examples and the standard MLlib pipeline."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array

from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, rows
from textsieve.operators import evaluation
from textsieve.operators.classifier import (
    classify_messages,
    predict_with_scores,
    train_classifier,
    train_classifiers,
)
from textsieve.operators.features import Featurizer
from textsieve.operators.mllib import from_mllib, to_mllib
from textsieve.operators.sampling import train_test_split
from textsieve.plans.inputs import build_source_corpus
from textsieve.runtime import dataframe_from_rows, materialize
from textsieve.sources.datasets import messages_from_values
from textsieve.sources.models import UnknownModelError, load_model, save_model

# Synthetic training texts.
FIVE_TEXTS = [
    ("win free prize", 1),
    ("free prize prize", 1),
    ("meeting agenda today", 0),
    ("project meeting notes", 0),
    ("free lunch today", 0),
]


def make_corpus_df(spark, labelled_rows):
    return dataframe_from_rows(spark, labelled_rows, "text string, label int")


@pytest.fixture(scope="module")
def small_model(spark):
    return train_classifier(make_corpus_df(spark, FIVE_TEXTS))


@pytest.fixture(scope="module")
def sides(spark, sample_dir):
    return train_test_split(materialize(build_source_corpus(spark, sample_dir)))


@pytest.fixture(scope="module")
def model(sides):
    return train_classifier(sides[0])


@pytest.fixture(scope="module")
def stock(sides):
    stages = [
        Tokenizer(inputCol="text", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=10_000),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(sides[0])


def get_model_scores(model, texts_df):
    return predict_with_scores(model, texts_df).select(
        "text", "ham_score", "spam_score", "prediction"
    )


def get_mllib_scores(pipeline, texts_df):
    scored_df = pipeline.transform(texts_df).withColumn(
        "raw", vector_to_array("rawPrediction")
    )
    return scored_df.selectExpr(
        "text", "raw[0] AS ham", "raw[1] AS spam", "int(prediction)"
    )


def test_scores_match_worked_example(spark, small_model):
    texts_df = messages_from_values(
        spark, ["win prize", "project meeting", "it is what it is"]
    )
    expected = [
        [-17.063687, -15.756736, 1],
        [-15.646452, -17.350727, 0],
        [-0.559616, -0.847298, 0],
    ]
    scores = [row[1:] for row in get_model_scores(small_model, texts_df).collect()]
    np.testing.assert_allclose(scores, expected, atol=1e-6)


def test_scoring_normalizes_messages_and_preserves_all_rows(spark, small_model):
    texts = ["WIN... prize!", "It is!", None, "", "$"]
    messages_df = messages_from_values(spark, texts)
    scored_rows = classify_messages(small_model, messages_df).collect()
    assert [row.text for row in scored_rows] == texts
    probabilities = [row.spam_probability for row in scored_rows]
    assert probabilities[:2] == pytest.approx([0.787002, 3 / 7], abs=1e-6)
    assert scored_rows[2].margin == scored_rows[3].margin == scored_rows[4].margin
    assert (
        classify_messages(small_model, messages_df, normalize=False).first().prediction
        == 0
    )


def test_tie_is_classified_as_ham(spark):
    balanced_model = train_classifier(
        make_corpus_df(spark, [("win", 1), ("agenda", 0)])
    )
    scored_df = classify_messages(balanced_model, messages_from_values(spark, ["the"]))
    assert_rows_equal(
        scored_df.select("margin", "prediction", "spam_probability"), [(0.0, 0, 0.5)]
    )


def test_probabilities_are_numerically_stable_for_extreme_margins(spark, small_model):
    messages_df = messages_from_values(spark, ["win " * 50_000, "meeting " * 50_000])
    scored_rows = classify_messages(small_model, messages_df).collect()
    assert [row.spam_probability for row in scored_rows] == [1.0, 0.0]


@pytest.mark.parametrize("labelled", [[], FIVE_TEXTS[:2], FIVE_TEXTS[2:]])
def test_training_requires_both_classes(spark, labelled):
    with pytest.raises(ValueError, match="both classes"):
        train_classifier(make_corpus_df(spark, labelled))


def test_single_pass_training_matches_mllib_parameters(model, stock):
    imported_model = from_mllib(stock)
    assert (imported_model.featurizer, imported_model.training_rows) == (
        model.featurizer,
        model.training_rows,
    )
    for name in ("idf", "log_prior", "log_likelihood"):
        np.testing.assert_allclose(
            getattr(model, name), getattr(imported_model, name), atol=1e-10
        )


def test_scores_match_mllib_pipeline(model, stock, sides):
    assert_rows_equal(
        get_model_scores(model, sides[1]), rows(get_mllib_scores(stock, sides[1]))
    )


def test_metrics_match_mllib_evaluators(model, stock, sides):
    scored_df = predict_with_scores(model, sides[1])
    mllib_scored_df = stock.transform(sides[1])
    metrics = evaluation.accuracy_and_f1(scored_df).first()
    for name, value in (("accuracy", metrics.accuracy), ("f1", metrics.weighted_f1)):
        evaluator = MulticlassClassificationEvaluator(metricName=name)
        assert value == pytest.approx(evaluator.evaluate(mllib_scored_df))
    expected_auc = BinaryClassificationEvaluator(numBins=0).evaluate(mllib_scored_df)
    assert evaluation.evaluate_with_raw_auc(model, sides[1])[1] == pytest.approx(
        expected_auc
    )


def test_exported_pipeline_matches_model_scores_on_raw_text(spark, model, tmp_path):
    to_mllib(spark, model).save(str(tmp_path / "pipeline"))
    messages_df = messages_from_values(spark, EDGE_CASE_TEXTS)
    actual_df = get_mllib_scores(
        PipelineModel.load(str(tmp_path / "pipeline")), messages_df
    )
    expected_df = classify_messages(model, messages_df).select(
        "text", "margin", "prediction"
    )
    assert_rows_equal(
        actual_df.selectExpr("text", "spam - ham", "prediction"), rows(expected_df)
    )


def test_import_rejects_unsupported_pipeline(stock):
    with pytest.raises(ValueError, match="Expected"):
        from_mllib(PipelineModel(stock.stages[1:]))


def test_save_model_preserves_featurizer_and_overwrites_previous_model(
    spark, small_model, tmp_path
):
    path = str(tmp_path / "model")
    with pytest.raises(UnknownModelError):
        load_model(spark, path)
    featurizer = Featurizer(64, ("free", "o'clock"))
    custom_model = train_classifier(
        make_corpus_df(spark, FIVE_TEXTS), featurizer, smoothing=0.5
    )
    save_model(spark, small_model, path)
    save_model(spark, custom_model, path)
    reloaded = load_model(spark, path)
    assert reloaded.featurizer == custom_model.featurizer
    assert rows(reloaded.parameters(spark)) == rows(custom_model.parameters(spark))


@pytest.mark.parametrize("normalize", [True, False])
def test_scoring_preserves_input_columns_with_conflicting_names(
    spark, small_model, normalize
):
    messages_df = dataframe_from_rows(
        spark, [("Free!", "mine", 7)], "text string, tokens string, tf int"
    )
    scored_df = classify_messages(small_model, messages_df, normalize)
    assert scored_df.columns == [
        *messages_df.columns,
        "margin",
        "prediction",
        "spam_probability",
    ]
    assert scored_df.first()[:3] == ("Free!", "mine", 7)


def test_incremental_training_matches_full_retraining(spark, small_model):
    def get_updated_fingerprint(changes, **options):
        changes_df = dataframe_from_rows(
            spark, changes, "text string, label int, previous_label int"
        )
        return train_classifiers(changes_df, ["label"], earlier=small_model, **options)[
            0
        ].fingerprint()

    new_rows = [
        ("free cash", 1),
        ("free cash", 1),
        ("", 0),
        ("the", 0),
        ("without a label", None),
    ]
    retrained_model = train_classifier(
        make_corpus_df(spark, [*FIVE_TEXTS[:4], ("free lunch today", 1), *new_rows])
    )
    changes = [("free lunch today", 1, 0), *((*row, None) for row in new_rows)]
    assert get_updated_fingerprint(changes) == retrained_model.fingerprint()
    assert get_updated_fingerprint([]) == small_model.fingerprint()
    with pytest.raises(ValueError, match="both classes"):
        get_updated_fingerprint([(text, 1, 0) for text, _ in FIVE_TEXTS[2:]])
    with pytest.raises(ValueError, match="same featurizer"):
        get_updated_fingerprint(changes, featurizer=Featurizer(100))
