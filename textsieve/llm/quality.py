"""Quality rules with thresholds calibrated to bound the false rejection rate.

A single strictness level moves the thresholds of all rules together, from lenient to strict. For
each stratum, levels are tested in that order on labelled documents with an exact binomial test,
stopping at the first failure ("Learn then Test", Angelopoulos et al., 2021). The error probability
is split evenly across strata (Bonferroni correction). So with the given confidence, in all strata
simultaneously, the rules reject at most the given fraction of good documents that pass the base
checks.

The guarantee assumes that the distinct labelled texts are an independent sample of their stratum.
"""

import itertools
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.batches import (
    EncodedWords,
    map_rows,
    lengths_to_offsets,
    to_raw_bytes,
    with_computed_columns,
)
from textsieve.llm.rows import deduplicate_labels, text_or_empty
from textsieve.operators.relational import lookup_join
from textsieve.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
NUM_LEVELS = 40

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_LETTER = r"[A-Za-z]|[^\x00-\x7f]"

# Three word codes below this limit can be packed into one 63-bit integer.
PACKABLE_WORDS = 1 << 21
WINDOWS_AT_ONCE = 1 << 18

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)


class Rule(NamedTuple):
    """Rejects rows whose ``statistic`` reaches a threshold ranging from ``lenient`` to ``strict``."""

    statistic: str
    lenient: float
    strict: float


RULES = (
    Rule("n_symbols / n_words", 1.0, 0.05),
    Rule("n_dup_lines / n_lines", 0.9, 0.2),
    Rule("n_repeat_words / n_words", 0.5, 0.2),
    Rule("n_upper_words / n_words", 0.9, 0.2),
    Rule("n_letterless_words / n_words", 0.8, 0.15),
    Rule("word_chars / n_words", 20.0, 9.0),
    Rule("word_chars / n_words", 2.0, 3.5),
)


def measure(texts: pa.Array) -> list[np.ndarray]:
    """Compute the :data:`QUALITY_METRICS` for a batch of texts.

    Words are split on ASCII whitespace and lines on ``\\n``. Both are dictionary-encoded and
    counted by their integer codes.
    """
    words = _encode_nonblank_parts(pc.ascii_split_whitespace(texts))
    lines = _encode_nonblank_parts(pc.split_pattern(texts, "\n"))
    data, byte_offsets = to_raw_bytes(texts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        values = word_values.to_numpy(zero_copy_only=False)
        return np.array(
            [values[codes].sum() for codes in _split_codes_by_text(words)], np.int64
        )

    n_lines = np.diff(lines.offsets)
    return [
        np.diff(words.offsets),
        sum_per_text(pc.utf8_length(words.distinct)),
        np.diff(np.flatnonzero(_IS_SYMBOL[data]).searchsorted(byte_offsets)),
        n_lines - [len(np.unique(codes)) for codes in _split_codes_by_text(lines)],
        np.array(
            [
                _count_repeated_words(codes, len(words.distinct))
                for codes in _split_codes_by_text(words)
            ]
        ),
        n_lines,
        sum_per_text(pc.ascii_is_upper(words.distinct)),
        sum_per_text(pc.invert(pc.match_substring_regex(words.distinct, _LETTER))),
    ]


def _encode_nonblank_parts(parts: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the words or lines of each text, dropping blank ones."""
    encoded = parts.flatten().dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    is_blank = pc.or_(pc.equal(distinct, ""), pc.ascii_is_space(distinct))
    blank_indices = np.flatnonzero(is_blank.to_numpy(zero_copy_only=False)[codes])
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    return EncodedWords(
        distinct,
        np.delete(codes, blank_indices),
        offsets - blank_indices.searchsorted(offsets),
    )


def _split_codes_by_text(parts: EncodedWords) -> list[np.ndarray]:
    return [
        parts.codes[start:end]
        for start, end in itertools.pairwise(parts.offsets.tolist())
    ]


def _count_repeated_words(codes: np.ndarray, n_distinct: int) -> int:
    """Count the words covered by any word trigram that occurs more than once."""
    trigrams = codes[:-2].astype(np.int64) * n_distinct + codes[1:-1]
    if n_distinct > PACKABLE_WORDS:
        trigrams = np.sort(trigrams).searchsorted(trigrams)
    trigrams *= n_distinct
    trigrams += codes[2:]
    sorted_trigrams = np.sort(trigrams)
    if not len(
        duplicates := sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
    ):
        return 0
    chunks = np.split(trigrams, range(WINDOWS_AT_ONCE, len(trigrams), WINDOWS_AT_ONCE))
    is_repeated = [
        duplicates.take(duplicates.searchsorted(chunk), mode="clip") == chunk
        for chunk in chunks
    ]
    return int(
        np.count_nonzero(np.convolve(np.concatenate(is_repeated), np.ones(3, bool)))
    )


def with_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the :data:`QUALITY_METRICS` and ``base_failed``. Null texts have no words.

    Long texts are not chunked; for prose, memory use is about ten times the text size.
    """
    schema = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics_df = with_computed_columns(docs, text_or_empty(text), measure, schema)
    return metrics_df.withColumn("base_failed", F.expr(base_failed_sql))


def rejection_level(rules: Sequence[Rule] = RULES) -> Column:
    """Return the lowest level at which a row's metrics fail a rule, or ``NUM_LEVELS + 1`` if none.

    Level 0 rejects nothing, and level 1 uses the lenient thresholds.
    """
    fractions = [
        (F.expr(r.statistic) - r.lenient) / (r.strict - r.lenient) for r in rules
    ]
    levels = [F.ceil(fraction * (NUM_LEVELS - 1)) + 1 for fraction in fractions]
    min_level = F.greatest(F.least(*levels, F.lit(NUM_LEVELS + 1)), F.lit(1))
    return F.when(~F.col("base_failed"), min_level.cast("int"))


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the exact probability of at most ``k`` events in ``n`` trials."""
    if k >= n:
        return 1.0
    events = np.arange(1, k + 1)
    log_ratios = np.log((n - events + 1) / events) + math.log(p / (1 - p))
    return float(np.exp(n * math.log1p(-p) + np.append(0, np.cumsum(log_ratios))).sum())


def choose_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, error: float
) -> int:
    """Return the level with the fewest misclassifications among those passing the binomial test.

    Ties go to the most lenient level. ``good_counts`` and ``bad_counts`` are histograms of the
    labelled documents by :func:`rejection_level`.
    """
    good_rejected = np.cumsum(good_counts)
    bad_rejected = np.cumsum(bad_counts)
    max_level = 0
    while (
        max_level < NUM_LEVELS
        and binomial_cdf(good_rejected[max_level + 1], good_counts.sum(), risk) <= error
    ):
        max_level += 1
    return int(np.argmin((good_rejected - bad_rejected)[: max_level + 1]))


def calibrate_levels(
    examples: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Calibrate a ``level`` per ``stratum`` from ``rejected_from`` and ``label`` (1 is good).

    The result also includes each stratum's ``good_examples`` and ``falsely_rejected`` counts.
    All examples are aggregated in Spark, and each stratum is tested on its histogram alone.
    """
    counts = examples.groupBy("stratum", "rejected_from", "label").count()
    cells = F.collect_list(F.struct("label", "rejected_from", "count")).alias("cells")
    histograms = materialize(counts.groupBy("stratum").agg(cells))
    error = (1 - confidence) / max(histograms.count(), 1)
    calibrate = partial(_calibrate_stratum, max_false_rejection, error)
    schema = "stratum string, level int, good_examples long, falsely_rejected long"
    return map_rows(histograms, partial(map, calibrate), schema)


def _calibrate_stratum(risk: float, error: float, histogram: dict) -> tuple:
    bad_counts, good_counts = counts = np.zeros((2, NUM_LEVELS + 2), np.int64)
    for cell in histogram["cells"]:
        counts[cell["label"], cell["rejected_from"]] = cell["count"]
    level = choose_level(good_counts, bad_counts, risk, error)
    return (
        histogram["stratum"],
        level,
        int(good_counts.sum()),
        int(good_counts[: level + 1].sum()),
    )


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``kept``, ``stratum`` and ``level`` per row.

    ``labels.quality`` is 1 for good; null labels are ignored and conflicts resolve to good. A null
    stratum is treated as "". A stratum with too few good examples to pass any test gets level 0,
    where only the base checks apply. Duplicate rows are preserved in the output, but identical
    texts count as one calibration example regardless of id. Null and empty texts fail the base
    checks, other columns are ignored, and empty input returns no rows.
    """
    key_cols = text_or_empty(stratum_col).alias("stratum"), F.xxhash64("text").alias(
        "text_hash"
    )
    metrics_df = with_quality_metrics(docs.select("doc_id", *key_cols, "text")).drop(
        "text"
    )
    scored_df = materialize(
        metrics_df.withColumn("rejected_from", rejection_level(rules))
    )
    example_cols = ["stratum", "text_hash", "rejected_from"]
    candidates = (
        scored_df.filter("NOT base_failed").select("doc_id", *example_cols).distinct()
    )
    labelled_df = candidates.join(deduplicate_labels(labels, "quality"), "doc_id")
    examples = labelled_df.groupBy(*example_cols).agg(F.max("label").alias("label"))
    levels = materialize(calibrate_levels(examples, max_false_rejection, confidence))
    joined_df = lookup_join(scored_df, levels, ["stratum"], "doc_id", "left").fillna(
        0, ["level"]
    )
    is_kept = F.expr("NOT base_failed AND rejected_from > level AS kept")
    return joined_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", is_kept, "stratum", "level"
    )
