"""Experiments that fit multiple models.

Each experiment hashes the corpus once and aggregates counts over small disjoint groups. Models are
fitted from sums of these tallies, and a second pass scores each text with the models that were not
trained on it.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions import metrics
from textsieve.functions.hashing import SEED, seeded_hash, unit_interval_hash
from textsieve.functions.labels import CLASSES, HAM, SPAM
from textsieve.operators.classifier import (
    SMOOTHING,
    SpamModel,
    fit_naive_bayes,
    predict,
    predicted_class,
    with_routed_margin,
)
from textsieve.operators.cleaning import clean_corpus, clean_rows, dedup_text
from textsieve.operators.evaluation import compare_models, outcome_counts
from textsieve.operators.features import Featurizer, Tally, hashing_tf, tally
from textsieve.operators.profiling import source_bit, source_names, pad_missing_sources
from textsieve.runtime import map_concurrently, dataframe_from_rows, materialize

FOLDS = 5


def _fit_fold_models(
    tallies: Mapping[tuple, Tally],
    num_folds: int,
    featurizer: Featurizer,
    smoothing: float,
) -> dict[int, SpamModel]:
    """Fit one model per fold on all other folds, using tallies keyed by (fold, label)."""
    totals = [
        _sum_tallies([tallies[fold, label] for fold in range(num_folds)])
        for label in CLASSES
    ]
    return {
        fold: fit_naive_bayes(
            *(totals[label] - tallies[fold, label] for label in CLASSES),
            featurizer,
            smoothing,
        )
        for fold in range(num_folds)
    }


def out_of_fold_margins(corpus: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add each text's out-of-fold ``margin``, from a model that was not trained on it."""
    featurizer = Featurizer()
    hashed = materialize(
        featurizer.counts(corpus).withColumn("fold", seeded_hash("text") % num_folds)
    )
    tallies = tally(hashed, ["fold", "label"], featurizer.num_features)
    models = _fit_fold_models(tallies, num_folds, featurizer, SMOOTHING)
    return with_routed_margin(hashed, models, "fold").drop("fold", "tf")


def cross_validate(
    corpus: DataFrame,
    num_features_grid: Sequence[int],
    smoothing_grid: Sequence[float],
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Count correct out-of-fold predictions for each (``num_features``, ``smoothing``) pair.

    ``best`` flags the most accurate pair. Ties are broken by fewer features, then less smoothing.
    """
    stop_words = Featurizer().stop_words
    hashed = (
        Featurizer()
        .tokens(corpus)
        .withColumn("fold", seeded_hash("text", seed) % num_folds)
    )
    for num_features in num_features_grid:
        hashed = hashing_tf(hashed, num_features, output=f"tf_{num_features}")
    hashed = materialize(hashed.drop("text", "tokens"))

    def evaluate(num_features: int) -> list[tuple[int, float, int, int]]:
        vector_col = f"tf_{num_features}"
        tallies = tally(hashed, ["fold", "label"], num_features, vector_col)
        scored = hashed.select("fold", "label", vector_col)
        for i, smoothing in enumerate(smoothing_grid):
            models = _fit_fold_models(
                tallies, num_folds, Featurizer(num_features, stop_words), smoothing
            )
            scored = with_routed_margin(
                scored, models, "fold", f"margin_{i}", vector_col
            )
        is_correct = [
            predicted_class(f"margin_{i}") == F.col("label")
            for i in range(len(smoothing_grid))
        ]
        correct_counts = scored.agg(*map(F.count_if, is_correct)).first()
        num_texts = sum(group.texts for group in tallies.values())
        return [
            (num_features, smoothing, num_texts, n)
            for smoothing, n in zip(smoothing_grid, correct_counts)
        ]

    results = [
        row
        for rows in map_concurrently(corpus.sparkSession, evaluate, num_features_grid)
        for row in rows
    ]
    schema = "num_features int, smoothing double, corpus_rows bigint, correct bigint"
    rank_window = Window.orderBy(F.desc("correct"), "num_features", "smoothing")
    return dataframe_from_rows(corpus.sparkSession, results, schema).withColumn(
        "best", F.row_number().over(rank_window) == 1
    )


def _sum_tallies(tallies: Sequence[Tally]) -> Tally:
    return sum(tallies[1:], tallies[0])


def compute_learning_curve(corpus: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Fit a model on each ``train_percent`` of the corpus and evaluate on a shared holdout set.

    The training samples are nested, and texts outside the largest sample form the holdout set.
    """
    featurizer = Featurizer()
    percents = sorted(percents)
    sample_hash = unit_interval_hash("text")
    min_percent = F.coalesce(
        *(F.when(sample_hash < percent / 100, percent) for percent in percents)
    )
    banded = materialize(corpus.withColumn("band", min_percent))
    training = featurizer.counts(banded.filter("band IS NOT NULL"))
    tallies = tally(training, ["band", "label"], featurizer.num_features)
    models = {
        percent: fit_naive_bayes(
            *(
                _sum_tallies([tallies[band, label] for band in percents[:end]])
                for label in CLASSES
            ),
            featurizer,
        )
        for end, percent in enumerate(percents, start=1)
    }
    outcomes = compare_models(models, banded.filter("band IS NULL"), "train_percent")
    return outcomes.withColumn("accuracy", metrics.accuracy())


def corpus_with_sources(rows: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Build the corpus with a ``held_by`` bitmask of the sources containing each text."""
    return clean_corpus(rows, F.bit_or(source_bit(sources)).alias("held_by"))


def outcomes_by_source(
    model: SpamModel, holdout: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and accuracy per source on rows from :func:`corpus_with_sources`."""
    scored = predict(model, holdout).select(
        F.explode(source_names("held_by", sources)).alias("source"),
        "label",
        "prediction",
    )
    outcomes = outcome_counts(pad_missing_sources(scored, sources), ["source"])
    return outcomes.withColumn("accuracy", metrics.accuracy())


def leave_each_source_out(rows: DataFrame, sources: Sequence[str]) -> DataFrame:
    """For each source, train on all other sources and evaluate on the texts unique to it.

    Excluding a source changes the corpus in only two ways: its unique texts are removed, and texts
    that only it labels as spam become ham. Each model is therefore fitted from the corpus totals
    with these two adjustments.
    """
    featurizer = Featurizer()
    bit = source_bit(sources)
    corpus = clean_corpus(
        rows,
        F.bit_or(bit).alias("held_by"),
        F.bit_or(bit * F.col("label")).alias("spam_by"),
    ).selectExpr(
        "text",
        "label",
        "IF(bit_count(held_by) = 1, held_by, 0) AS only_in",
        "IF(bit_count(held_by) > 1 AND bit_count(spam_by) = 1, spam_by, 0) AS spam_only_in",
    )
    hashed = materialize(featurizer.counts(corpus).drop("text"))
    tallies = tally(
        hashed, ["label", "only_in", "spam_only_in"], featurizer.num_features
    )

    bits = [1 << position for position in range(len(sources))]
    ham, spam = (
        _sum_tallies([tallies[label, only_in, 0] for only_in in (0, *bits)])
        for label in CLASSES
    )
    spam = _sum_tallies([spam, *(tallies[SPAM, 0, bit] for bit in bits)])
    models = {
        bit: fit_naive_bayes(
            ham - tallies[HAM, bit, 0] + tallies[SPAM, 0, bit],
            spam - tallies[SPAM, bit, 0] - tallies[SPAM, 0, bit],
            featurizer,
        )
        for bit in bits
    }

    source_rows = [
        (bit, name, models[bit].training_rows) for bit, name in zip(bits, sources)
    ]
    source_lookup = dataframe_from_rows(
        rows.sparkSession, source_rows, "only_in long, source string, train_rows long"
    )
    outcomes = routed_outcomes(hashed.filter("only_in > 0"), models, "only_in")
    return (
        source_lookup.join(outcomes, "only_in", "left")
        .drop("only_in")
        .fillna(0)
        .withColumn("accuracy", metrics.accuracy())
    )


def routed_outcomes(hashed: DataFrame, models: Mapping, key_col: str) -> DataFrame:
    """Score each row with the model selected by ``key_col`` and return confusion counts per key."""
    scored = with_routed_margin(hashed, models, key_col).withColumn(
        "prediction", predicted_class("margin")
    )
    return outcome_counts(scored, [key_col])


class WeeklyReplay:
    """Rebuild the corpus as of each week's start from raw ``text``, ``label`` and ``week`` rows.

    Rows with a null ``week`` form the initial corpus. A text is added in the week it first
    appears and counts as spam from the first week any row labels it as spam.
    """

    def __init__(self, rows: DataFrame):
        self.featurizer = Featurizer()
        corpus = dedup_text(
            clean_rows(rows).withColumn(
                "week", F.expr("coalesce(week, DATE'0001-01-01')")
            ),
            F.min("week").alias("week"),
            F.expr("min(IF(label = 1, week, NULL)) AS spam_week"),
        )
        self._hashed = materialize(
            self.featurizer.counts(corpus).select("week", "spam_week", "tf")
        )

    def models(self, weeks: Sequence[date]) -> dict[date, SpamModel]:
        """Fit one model per week on all data available before that week.

        Events before the first week are aggregated into one period, so a longer history does not
        increase the amount of data collected to the driver.
        """
        history_date = F.lit(min(weeks) - timedelta(1))
        events = self._hashed.selectExpr(
            "tf", "stack(2, false, week, true, spam_week) AS (turns_spam, happens)"
        ).filter(F.col("happens") < max(weeks))
        events = events.withColumn("happens", F.greatest("happens", history_date))
        num_features = self.featurizer.num_features
        tallies = tally(events, ["turns_spam", "happens"], num_features)
        cumulative = {False: Tally.empty(num_features), True: Tally.empty(num_features)}
        models = {}
        for week in sorted({*weeks, *(event_week for _, event_week in tallies)}):
            if week in weeks:
                total, spam = cumulative[False], cumulative[True]
                models[week] = fit_naive_bayes(total - spam, spam, self.featurizer)
            for is_spam_event in cumulative:
                cumulative[is_spam_event] += tallies[is_spam_event, week]
        return models

    def outcomes(self, models: Mapping[date, SpamModel]) -> DataFrame:
        """Return each model's confusion counts on its week's new texts, as labelled that week."""
        new_texts = self._hashed.filter(F.col("week").isin(*models))
        labelled = new_texts.withColumn("label", F.expr("int(spam_week <=> week)"))
        return routed_outcomes(labelled, models, "week")
