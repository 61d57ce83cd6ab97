"""Score documents for toxicity and filter them using thresholds calibrated per language.

The classifier is trained on a bounded sample of the labelled documents. In parallel, one task per
fold trains on the other folds and scores the held-out texts. Every labelled text therefore has an
out-of-sample score, and all of them are used to calibrate the thresholds. Every document is scored
in full, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm import convnet
from textsieve.llm.batches import map_batches, slice_bounds, with_computed_columns
from textsieve.llm.rows import (
    filter_by_keys,
    deduplicate_labels,
    row_key,
    text_or_empty,
)
from textsieve.operators.relational import lookup_join
from textsieve.runtime import materialize

DEFAULT_THRESHOLD = 0.7

# Size limits for the training sample, which must fit in a single task.
MAX_SAMPLE_DOCUMENTS = 12_000
MAX_SAMPLE_BYTES = 40 << 20
MAX_DOCUMENT_SAMPLE_FRACTION = 0.01
FOLDS = 4

THRESHOLD_STEPS = 100
BINS_PER_LOGIT = 10
# An example this close to a threshold, in log-odds, counts as a partial error on either side.
SMOOTHING_BANDWIDTH_LOGITS = 0.5
# Weight of the pooled error rate in each language's calibration, as a pseudo-count of examples.
POOLED_EXAMPLES = 50
# Cost of accepting a toxic document, relative to a cost of one for rejecting a clean document.
FALSE_NEGATIVE_COST = 3


class FittedClassifier(NamedTuple):
    """A trained classifier and the out-of-fold ``unseen_score`` for each sampled ``text_hash``."""

    model: convnet.ConvNet
    cross_scores: DataFrame


class LanguageThresholds(NamedTuple):
    """A ``threshold`` and ``examples`` count per ``lang``, plus a pooled fallback threshold."""

    by_language: DataFrame
    pooled: float


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> FittedClassifier:
    """Train on at most ``max_documents`` and ``max_bytes`` of the texts labelled by ``labels.toxic``.

    Documents are sampled by id hash, with quotas of one third toxic and two thirds clean. Texts
    larger than 1% of ``max_bytes`` are excluded. Null labels are ignored, conflicting labels
    resolve to toxic, and duplicate ids resolve to the lexicographically greatest text. Identical
    texts share a fold.
    """
    unique_labels = materialize(deduplicate_labels(labels, "toxic")).withColumn(
        "draw", F.xxhash64("doc_id")
    )
    toxic, clean = (
        unique_labels.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(max_documents * thirds // 3)
        for label, thirds in [(1, 1), (0, 2)]
    )
    sample = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .filter(F.octet_length("text") <= max_bytes * MAX_DOCUMENT_SAMPLE_FRACTION)
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumns(
            {"draw": F.xxhash64("doc_id", "label"), "text_hash": F.xxhash64("text")}
        )
    )
    sizes = np.array(
        sorted(sample.select("draw", F.octet_length("text")).collect()), np.int64
    )
    sample_keys, lengths = sizes.reshape(-1, 2).T
    if len(excess_keys := sample_keys[np.cumsum(lengths) > max_bytes]):
        sample = sample.filter(F.col("draw") < int(excess_keys[0]))
    runs = (
        sample.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(FOLDS))))
        .withColumn("left_out", F.pmod("text_hash", F.lit(FOLDS)) == F.col("run"))
        .repartitionById(FOLDS + 1, "run")
        .sortWithinPartitions("left_out", "draw")
    )
    results = materialize(
        map_batches(
            runs, _fit_fold, "text_hash long, unseen_score double, model binary"
        )
    )
    model_rows = results.filter(F.isnotnull("model")).select("model").collect()
    model = (
        convnet.ConvNet.from_bytes(model_rows[0].model)
        if model_rows
        else convnet.build_untrained_net()
    )
    return FittedClassifier(model, results.filter(F.isnull("model")).drop("model"))


def _fit_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
    """Train one model and yield its out-of-fold scores, or the model itself for the full-sample run."""
    if batches := list(batches):
        sample = pa.Table.from_batches(batches)
        train_set = sample.slice(0, sample["left_out"].to_pylist().count(False))
        model = convnet.train(train_set["text"], train_set["label"].to_numpy())
        if sample["run"][0].as_py() == FOLDS:
            yield [None], [None], [model.to_bytes()]
        for batch in sample.slice(len(train_set)).to_batches():
            for chunk in (
                batch.slice(*bounds) for bounds in slice_bounds(batch["text"])
            ):
                yield chunk["text_hash"], model.score(chunk["text"]), pa.nulls(
                    len(chunk)
                )


def with_scores(
    docs: DataFrame, model: convnet.ConvNet, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the row's full text.

    Null text is scored as an empty string. Scoring a long text uses tens of times its size in memory.
    """

    def compute_scores(texts: pa.Array) -> list[np.ndarray]:
        return [model.score(texts).round(6)]

    return with_computed_columns(
        docs, text_or_empty(text), compute_scores, "score double"
    )


def _logit(probability: Column) -> Column:
    return F.log((probability + 1e-6) / (1 + 1e-6 - probability))


def calibrate_thresholds(
    examples: DataFrame, pooled_examples: int = POOLED_EXAMPLES
) -> LanguageThresholds:
    """Find the ``score`` threshold with the lowest cost of misclassifying ``label`` for each ``lang``.

    The cost includes the pooled error rate, which shrinks languages with few examples towards the
    pooled threshold. A null ``lang`` gets no threshold of its own. Unless both classes are present,
    nothing is calibrated and the pooled threshold is the default. Only binned scores are shuffled.
    """
    binned_logit = F.round(_logit(F.col("score")) * BINS_PER_LOGIT) / BINS_PER_LOGIT
    bins = examples.groupBy("lang", "label", binned_logit.alias("log_odds")).count()
    threshold_grid = F.explode(
        F.lit([step / THRESHOLD_STEPS for step in range(1, THRESHOLD_STEPS)])
    )
    margin = (F.col("log_odds") - _logit(F.col("threshold"))) * (2 * F.col("label") - 1)
    weighted_count = F.expr(f"count * IF(label = 1, {FALSE_NEGATIVE_COST}, 1)")
    error_curves = materialize(
        bins.withColumn("threshold", threshold_grid)
        .groupBy("lang", "threshold")
        .agg(
            F.sum(
                weighted_count / (1 + F.exp(margin / SMOOTHING_BANDWIDTH_LOGITS))
            ).alias("errors"),
            F.sum("count").alias("examples"),
            F.expr("sum(count * label) AS toxic"),
        )
    )
    rate_sql = "IF(sum(toxic) BETWEEN 1 AND sum(examples) - 1, sum(errors) / sum(examples), NULL)"
    rates = dict(
        error_curves.groupBy("threshold")
        .agg(F.expr(f"{rate_sql} AS rate"))
        .dropna()
        .collect()
    )
    pooled_rate = F.create_map(*map(F.lit, chain(*rates.items()))).cast(
        "map<double, double>"
    )
    cost = F.round(
        F.col("errors") + pooled_examples * pooled_rate[F.col("threshold")], 9
    )
    best_threshold = F.min(F.struct("cost", "threshold"))["threshold"].alias(
        "threshold"
    )
    costs = error_curves.withColumn("cost", cost).dropna()
    pooled = min(
        sorted(rates),
        key=lambda threshold: round(rates[threshold], 12),
        default=DEFAULT_THRESHOLD,
    )
    return LanguageThresholds(
        costs.groupBy("lang").agg(best_threshold, F.max("examples").alias("examples")),
        pooled,
    )


def _classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    model, out_of_fold_scores = fit_classifier(docs, labels)
    keyed_docs = docs.select("doc_id", row_key().alias("key"), "lang", "text")
    scores = materialize(with_scores(keyed_docs, model).drop("text"))
    examples = (
        scores.join(deduplicate_labels(labels, "toxic"), "doc_id")
        .groupBy("lang", "key.text_hash")
        .agg(F.max("label").alias("label"), F.max("score").alias("score"))
        .join(
            F.broadcast(out_of_fold_scores.dropDuplicates(["text_hash"])),
            "text_hash",
            "left",
        )
        .withColumn("score", F.coalesce("unseen_score", "score"))
    )
    language_thresholds, pooled_threshold = calibrate_thresholds(examples)
    return (
        lookup_join(scores, materialize(language_thresholds), ["lang"], "key", "left")
        .withColumn("calibrated", F.isnotnull("threshold"))
        .fillna(pooled_threshold, ["threshold"])
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def assess_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold``, ``calibrated`` and ``rejected`` per row.

    A language is ``calibrated`` if it has a labelled text; other languages and null use the pooled
    threshold. Duplicate rows are preserved, but identical texts count as one example. Other columns
    are ignored. Nothing is rejected if there are no labels or only one class. Empty input produces
    an empty result.
    """
    columns = "doc_id", "lang", "score", "threshold", "calibrated", "rejected"
    return _classify_documents(docs, labels).select(*columns)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows rejected by :func:`assess_toxicity`, preserving all columns."""
    return filter_by_keys(
        docs, _classify_documents(docs, labels).filter("rejected").select("key"), "anti"
    )
