"""Tests for importing saved MLlib pipelines and rejecting unsupported ones with a specific error."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer

from tests.support import assert_rows_equal, at, write_tables
from textsieve.operators import mllib
from textsieve.operators.classifier import prepare_messages
from textsieve.plans import releases
from textsieve.runtime import dataframe_from_rows
from textsieve.sources.models import ModelRegistry
from textsieve.sources.tables import read_table


@pytest.fixture(scope="module")
def corpus(spark):
    # Synthetic messages.
    texts = [("win a free prize", 1), ("free cash today", 1), ("the meeting agenda", 0)]
    return dataframe_from_rows(spark, texts, "body string, label int").coalesce(1)


def stages(remover=None, hashing=None, idf=None, bayes=None):
    return [
        Tokenizer(inputCol="body", outputCol="words"),
        StopWordsRemover(
            stopWords=["FREE"], **remover or dict(inputCol="words", outputCol="kept")
        ),
        HashingTF(
            **dict(inputCol="kept", outputCol="counts", numFeatures=512)
            | (hashing or {})
        ),
        IDF(**dict(inputCol="counts", outputCol="features") | (idf or {})),
        NaiveBayes(**bayes or {}),
    ]


@pytest.fixture(scope="module")
def fitted(corpus):
    return Pipeline(stages=stages()).fit(corpus)


def test_saved_pipeline_is_registered_once_with_its_origin(
    spark, workspace, tmp_path, fitted
):
    inbox_rows = [(0, None, at(), "FREE prize!!"), (1, None, at(), None)]
    data_dir = write_tables(tmp_path, {"inbox_messages": inbox_rows})
    path = str(tmp_path / "whole")
    fitted.save(path)
    messages_df = prepare_messages(read_table(spark, data_dir, "inbox_messages"))
    expected = [
        (
            row.message_id,
            int(row.prediction),
            row.rawPrediction[1] - row.rawPrediction[0],
        )
        for row in fitted.transform(
            messages_df.withColumnRenamed("text", "body")
        ).collect()
    ]
    for _ in range(2):
        assert_rows_equal(
            releases.adopt_and_score(spark, path, data_dir, workspace), expected
        )
    registry = ModelRegistry(workspace)
    assert_rows_equal(
        registry.cards().select("model_version", "origin", "training_rows"),
        [(1, path, 3)],
    )
    assert_rows_equal(
        registry.runs().select("model_version", "is_new"), [(1, True), (1, False)]
    )


def test_missing_corrupt_and_unsupported_pipelines_write_no_output(
    spark, workspace, tmp_path, corpus, fitted
):
    PipelineModel(fitted.stages[:2]).save(str(tmp_path / "other"))
    Pipeline(stages=stages()).save(str(tmp_path / "unfitted"))
    misconfigured_pipeline = Pipeline(stages=stages(hashing={"inputCol": "words"}))
    misconfigured_pipeline.fit(corpus).save(str(tmp_path / "rewired"))
    fitted.save(str(tmp_path / "damaged"))
    # Intentionally corrupt the NaiveBayes stage by truncating its data file.
    next((tmp_path / "damaged").glob("stages/4_*/data/*.parquet")).write_bytes(b"")
    expected_errors = {
        "absent": "no saved MLlib pipeline",
        "other": "exactly the stages",
        "unfitted": "not Tokenizer, StopWordsRemover, HashingTF, IDF, NaiveBayes",
        "damaged": "not a whole, fitted",
        "rewired": "HashingTF reads 'words' instead of 'kept', which StopWordsRemover writes",
    }
    for name, reason in expected_errors.items():
        with pytest.raises(mllib.UnsupportedPipelineError, match=reason):
            releases.adopt_and_score(
                spark, str(tmp_path / name), str(tmp_path), workspace
            )
    assert not Path(workspace.root).exists()


@pytest.mark.parametrize(
    "changes, reason",
    [
        ({"bayes": {"featuresCol": "counts"}}, "NaiveBayesModel reads 'counts'"),
        (
            {"remover": {"inputCols": ["words"], "outputCols": ["kept"]}},
            "Remover reads None",
        ),
        (
            {"hashing": {"binary": True}, "bayes": {"thresholds": [1, 2]}},
            "marks.*; .*thresholds",
        ),
        ({"bayes": {"modelType": "complement"}}, "2-class complement"),
        ({"bayes": {"smoothing": 0.0}}, "infinite weights"),
    ],
)
def test_error_reports_each_unsupported_setting(corpus, changes, reason):
    with pytest.raises(mllib.UnsupportedPipelineError, match=reason):
        mllib.from_mllib(Pipeline(stages=stages(**changes)).fit(corpus))


def test_rejects_mismatched_feature_dimensions(fitted):
    mismatched_stages = [*stages(hashing={"numFeatures": 64})[:3], *fitted.stages[3:]]
    with pytest.raises(mllib.UnsupportedPipelineError, match="64 buckets, IDF 512"):
        mllib.from_mllib(PipelineModel(mismatched_stages))


def test_score_parity_check_detects_hash_bucket_mismatch(spark, fitted):
    model = mllib.from_mllib(fitted)
    mllib.require_same_scores(spark, fitted, model)
    shifted_model = replace(
        model, log_likelihood=np.roll(model.log_likelihood, 1, axis=1)
    )
    with pytest.raises(
        mllib.UnsupportedPipelineError, match="hashes texts in another way"
    ):
        mllib.require_same_scores(spark, fitted, shifted_model)
