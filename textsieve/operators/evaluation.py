"""Evaluation metrics for rows with a true ``label`` and a ``prediction``, both 0 or 1."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions import metrics
from textsieve.operators.classifier import (
    SpamModel,
    with_model_margins,
    predict_with_models,
    predict_with_scores,
    predicted_class,
)
from textsieve.operators.curves import roc_auc

# Round scores so that mathematically equal sums still tie despite floating-point error.
SCORE_DECIMALS = 9


def outcome_counts(
    predictions: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, or overall if ``by`` is empty."""
    return predictions.groupBy(*by).agg(*metrics.confusion_matrix_counts())


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each observed (label, prediction) pair, sorted by pair."""
    pair_counts = predictions.groupBy("label", "prediction").agg(
        F.count("*").alias("n")
    )
    return pair_counts.orderBy("label", "prediction")


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a zero-filled confusion matrix per group, with one row for each true class."""
    return outcome_counts(predictions, by).selectExpr(
        *by, "stack(2, 0, tn, fp, 1, fn, tp) AS (label, predicted_ham, predicted_spam)"
    )


def accuracy_and_f1(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return outcome_counts(predictions, by).select(
        *by,
        metrics.confusion_matrix_total().alias("n"),
        metrics.accuracy().alias("accuracy"),
        metrics.weighted_f1().alias("weighted_f1"),
    )


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 per class, using 0 where a denominator is 0."""
    class_counts = outcome_counts(predictions).selectExpr(
        "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp)"
        " AS (label, support, predicted, correct)"
    )
    return class_counts.select(
        "label",
        "support",
        "predicted",
        metrics.ratio_or_zero("correct", "predicted").alias("class_precision"),
        metrics.ratio_or_zero("correct", "support").alias("class_recall"),
        metrics.ratio_or_zero(
            F.expr("2 * correct"), F.expr("support + predicted")
        ).alias("f1"),
    )


def metrics_by_period(predictions: DataFrame, period_col: str) -> DataFrame:
    """Compute accuracy, spam precision and spam recall for each value of ``period_col``."""
    return outcome_counts(predictions, [period_col]).select(
        period_col,
        metrics.confusion_matrix_total().alias("n"),
        metrics.accuracy().alias("accuracy"),
        metrics.spam_precision().alias("spam_precision"),
        metrics.spam_recall().alias("spam_recall"),
    )


def rolling_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute trailing 7-day metrics and first-week recall per ``model_version`` and ``day``.

    The windows run on pre-aggregated data, with one row per version and day.
    """
    version_window = Window.partitionBy("model_version")
    daily = outcome_counts(predictions, ["model_version", "day"]).withColumn(
        "age_days", F.datediff("day", F.min("day").over(version_window))
    )
    first_week_sums = (
        F.sum(F.when(F.col("age_days") < 7, F.col(cell))) for cell in ("tp", "fn")
    )
    tp, fn = (cell.over(version_window) for cell in first_week_sums)
    rolling_window = version_window.orderBy("age_days").rangeBetween(
        -6, Window.currentRow
    )
    rolling_counts = daily.select(
        "model_version",
        "day",
        "age_days",
        *(
            F.sum(cell).over(rolling_window).alias(cell)
            for cell in metrics.CONFUSION_CELLS
        ),
        metrics.ratio_or_zero(tp, tp + fn).alias("first_week_recall"),
    )
    return rolling_counts.select(
        "model_version",
        "day",
        "age_days",
        metrics.confusion_matrix_total().alias("n_7d"),
        metrics.accuracy().alias("accuracy_7d"),
        metrics.spam_recall().alias("recall_7d"),
        "first_week_recall",
    )


def compare_models(
    models: Mapping[int, SpamModel], labelled: DataFrame, key_col: str
) -> DataFrame:
    """Return each model's ``train_rows`` and confusion counts on the same texts, by ``key_col``."""
    model_structs = [
        F.struct(
            F.lit(model_id).alias(key_col),
            F.lit(model.training_rows).cast("long").alias("train_rows"),
            *metrics.confusion_matrix_counts("label", f"prediction_{model_id}"),
        )
        for model_id, model in models.items()
    ]
    outcomes = predict_with_models(models, labelled).agg(
        F.array(*model_structs).alias("models")
    )
    return outcomes.select(F.inline("models"))


def with_classification_metrics(outcomes: DataFrame) -> DataFrame:
    """Add accuracy, weighted F1, spam precision and spam recall to confusion counts."""
    return outcomes.withColumns(
        {
            "accuracy": metrics.accuracy(),
            "weighted_f1": metrics.weighted_f1(),
            "spam_precision": metrics.spam_precision(),
            "spam_recall": metrics.spam_recall(),
        }
    )


class EvaluationMetrics(NamedTuple):
    """A model's metrics on one test set, identified by a ``digest`` of its texts and labels."""

    digest: int = 0
    tn: int = 0
    fp: int = 0
    fn: int = 0
    tp: int = 0
    auc: float | None = None

    @property
    def cells(self) -> tuple[int, ...]:
        return self.tn, self.fp, self.fn, self.tp


def evaluate_holdout(
    trials: Sequence[tuple[SpamModel, str]], texts: DataFrame
) -> list[EvaluationMetrics]:
    """Evaluate each (model, label column) trial in a single pass over distinct texts.

    Each trial excludes rows where its label column is null.
    """
    model_ids = {
        model: i for i, model in enumerate(dict.fromkeys(model for model, _ in trials))
    }
    scored = with_model_margins({i: model for model, i in model_ids.items()}, texts)
    margin_cols = (f"margin_{model_ids[model]}" for model, _ in trials)
    return _compute_metrics(
        scored,
        [(label, margin, margin) for (_, label), margin in zip(trials, margin_cols)],
    )


def evaluate_with_raw_auc(
    model: SpamModel, texts: DataFrame
) -> tuple[EvaluationMetrics, float | None]:
    """Return the model's metrics against ``label``, and its AUC when ranking by ``spam_score``.

    The latter matches MLlib's default evaluator for naive Bayes. Joint likelihood decreases with
    text length, so this AUC is a poor measure of classifier quality.
    """
    trials = [("label", "margin", "margin"), ("label", "margin", "spam_score")]
    margin_metrics, raw_metrics = _compute_metrics(
        predict_with_scores(model, texts), trials
    )
    return margin_metrics, raw_metrics.auc


def _compute_metrics(
    scored: DataFrame, trials: Sequence[tuple[str, str, str]]
) -> list[EvaluationMetrics]:
    """Compute metrics for each trial, given as (label, log-odds, ranking score) column names."""
    stack_args = ", ".join(
        f"{i}, {', '.join(columns)}" for i, columns in enumerate(trials)
    )
    unpivoted = scored.withColumn("text", F.xxhash64("text")).selectExpr(
        "text", f"stack({len(trials)}, {stack_args}) AS (trial, label, margin, score)"
    )
    labelled = unpivoted.filter("label IS NOT NULL").withColumns(
        {
            "score": F.round("score", SCORE_DECIMALS),
            "digest": F.xxhash64("text", "label"),
            "tp": predicted_class("margin") * F.col("label"),
            "fp": predicted_class("margin") * (1 - F.col("label")),
        }
    )
    extra_aggs = map(
        F.expr, ["bit_xor(digest) AS digest", "sum(tp) AS tp", "sum(fp) AS fp"]
    )
    metrics_by_trial = {
        r.trial: EvaluationMetrics(
            r.digest, r.n_ham - r.fp, r.fp, r.n_spam - r.tp, r.tp, r.auc
        )
        for r in roc_auc(labelled, "score", ["trial"], *extra_aggs).collect()
    }
    return [metrics_by_trial.get(i, EvaluationMetrics()) for i in range(len(trials))]


def paired_comparison(
    old_model: SpamModel,
    new_model: SpamModel,
    labelled: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the texts only one model classifies correctly and run McNemar's test, per group.

    ``better`` is "old" or "new" if the difference is significant at the 5% level, and null
    otherwise. The test assumes independent samples, so ``labelled`` should be deduplicated by text.
    """
    old_correct, new_correct = (
        F.col(f"prediction_{key}") == F.col("label") for key in (1, 2)
    )
    counts = (
        predict_with_models({1: old_model, 2: new_model}, labelled)
        .groupBy(*by)
        .agg(
            F.count("*").alias("texts"),
            F.count_if(old_correct & new_correct).alias("both_right"),
            F.count_if(old_correct & ~new_correct).alias("only_old_right"),
            F.count_if(~old_correct & new_correct).alias("only_new_right"),
        )
    )
    z_score = metrics.ratio_or_zero(
        F.expr("only_new_right - only_old_right"),
        F.expr("sqrt(only_new_right + only_old_right)"),
    )
    better = F.when(z_score > metrics.Z_95, "new").when(z_score < -metrics.Z_95, "old")
    return counts.withColumns({"z_score": z_score, "better": better})
