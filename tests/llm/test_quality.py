"""Test quality metrics against a Python reference, and the calibration guarantee by simulation."""

import itertools
import math
import random
import re
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    load_sample_documents,
    write_data,
)
from tests.support import assert_rows_equal, rows
from textsieve.llm import quality, queries
from textsieve.runtime import dataframe_from_rows


def plain_measures(doc_id, text):
    text = text or ""
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    trigram_positions = {}
    for i in range(len(words) - 2):
        trigram_positions.setdefault(tuple(words[i : i + 3]), []).append(i)
    n_repeat_words = len(
        {
            i + k
            for starts in trigram_positions.values()
            if len(starts) > 1
            for i in starts
            for k in range(3)
        }
    )
    n_duplicate_lines = sum(
        bool(re.search(word_pattern, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeat_words,
        failed,
        not failed,
    )


@pytest.mark.parametrize("with_rows", [True, False])
def test_applies_only_base_checks_without_labels(
    spark, sample_dir, tmp_path, with_rows
):
    rng = random.Random(2)
    fragments = ["a", "b", "é#", "|", " ", " ", "\n", "\n", "\r", " "]
    random_docs = [
        (2_000 + n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *random_docs,
        *load_sample_documents(spark, sample_dir),
    ] * with_rows
    result_df = queries.apply_quality_rules(spark, write_data(spark, tmp_path, docs))
    assert_rows_equal(
        result_df.drop("stratum", "level"), itertools.starmap(plain_measures, docs)
    )


@pytest.mark.parametrize(
    "k, n", [(0, 1), (0, 300), (3, 300), (40, 3_000), (5, 5), (0, 0)]
)
def test_binomial_cdf_matches_exact_value(k, n):
    p = Fraction(1, 50)
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert quality.binomial_cdf(k, n, 0.02) == pytest.approx(float(exact), rel=1e-9)


def test_chosen_level_bounds_false_rejection_rate_at_given_confidence():
    probabilities = np.array(
        [0, *[0.003] * quality.NUM_LEVELS, 1 - 0.003 * quality.NUM_LEVELS]
    )
    holdouts = np.random.default_rng(3).multinomial(1_000, probabilities, size=1_000)
    bad_counts = np.full(len(probabilities), 1_000)
    levels = [
        quality.choose_level(good_counts, bad_counts, 0.05, 0.1)
        for good_counts in holdouts
    ]
    assert (
        np.mean(np.cumsum(probabilities)[levels] > 0.05) <= 0.1
        and np.median(levels) >= 10
    )


def test_calibrates_thresholds_per_stratum(spark):
    def generate_symbol_text(seed):
        return " ".join(f"{word}#" for word in generate_text(seed, 60).split())

    # Symbols are normal in the "code" stratum, and "rare" has too few labels to calibrate.
    groups = [
        ("text", lambda seed: generate_text(seed, 60), 1, 250, True),
        ("text", generate_symbol_text, 0, 20, False),
        (None, lambda seed: generate_text(seed, 60), 1, 250, True),
        (None, lambda seed: generate_text(seed, 60).upper(), 0, 20, False),
        ("code", generate_symbol_text, 1, 250, True),
        ("code", generate_symbol_text, 0, 20, True),
        ("rare", lambda seed: generate_text(seed, 60), 1, 100, True),
        ("rare", generate_symbol_text, 0, 20, True),
    ]
    cases = [
        (lang, make_text, label, kept)
        for lang, make_text, label, count, kept in groups
        for _ in range(count)
    ]
    docs_df = make_documents_df(
        spark,
        [(n, make_text(n), lang) for n, (lang, make_text, _, _) in enumerate(cases)],
    )
    label_rows = [(n, case[2]) for n, case in enumerate(cases)]
    labels_df = dataframe_from_rows(spark, label_rows * 2, "doc_id long, quality int")
    assessed_df = quality.assess_quality(docs_df.union(docs_df), labels_df).select(
        "doc_id", "kept"
    )
    assert_rows_equal(assessed_df, [(n, case[3]) for n, case in enumerate(cases)] * 2)


def test_more_strata_require_more_labels(spark):
    def calibrate_level(n_other_strata):
        examples = [("a", quality.NUM_LEVELS + 1, 1)] * 160 + [("a", 5, 0)]
        examples += [(f"other {n}", 5, 0) for n in range(n_other_strata)]
        examples_df = dataframe_from_rows(
            spark, examples, "stratum string, rejected_from int, label int"
        )
        return (
            quality.calibrate_levels(examples_df).filter("stratum = 'a'").first().level
        )

    assert (calibrate_level(0), calibrate_level(1)) == (5, 0)


def test_duplicate_texts_do_not_raise_calibrated_level(spark):
    docs = [
        *((n, generate_text(1, 60)) for n in range(250)),
        (250, generate_text(2, 60).upper()),
    ]
    labels_df = dataframe_from_rows(
        spark, [(n, int(n < 250)) for n, _ in docs], "doc_id long, quality int"
    )
    assessed_df = quality.assess_quality(make_documents_df(spark, docs), labels_df)
    assert_rows_equal(assessed_df.select("level", "kept").distinct(), [(0, True)])


def test_kept_flag_matches_reference_thresholds_at_calibrated_level(spark, sample_dir):
    def passes_thresholds(text, level):
        *counts, failed, _ = plain_measures(0, text)[1:]
        words = text.encode().split()
        lines = text.encode().split(b"\n")
        counts += [
            sum(bool(line.split()) for line in lines),
            sum(map(bytes.isupper, words)),
        ]
        counts.append(sum(not re.search(rb"[A-Za-z\x80-\xff]", word) for word in words))
        metrics = dict(zip(quality.QUALITY_METRICS, counts))
        for statistic, lenient, strict in quality.RULES * (not failed):
            numerator, denominator = map(metrics.get, statistic.split(" / "))
            scaled_ratio = (numerator / denominator - lenient) / (strict - lenient)
            failed |= scaled_ratio * (quality.NUM_LEVELS - 1) <= level - 1
        return not failed

    docs = load_sample_documents(spark, sample_dir)
    labels_df = queries.read(spark, sample_dir, "labels")
    assessed_df = quality.assess_quality(make_documents_df(spark, docs), labels_df)
    ((level,),) = rows(assessed_df.select("level").distinct())
    assert (
        level > 0 and not assessed_df.filter("NOT base_failed AND NOT kept").isEmpty()
    )
    assert_rows_equal(
        assessed_df.select("doc_id", "kept"),
        [(i, passes_thresholds(t, level)) for i, t in docs],
    )


def test_repeat_counts_match_reference_above_packable_word_limit(monkeypatch):
    texts = [
        generate_text(n, 300).replace("a", " ").replace("i", " ") for n in range(20)
    ]
    monkeypatch.setattr(quality, "PACKABLE_WORDS", 1)
    monkeypatch.setattr(quality, "WINDOWS_AT_ONCE", 97)
    repeat_counts = quality.measure(pa.array(texts))[
        quality.QUALITY_METRICS.index("n_repeat_words")
    ]
    assert repeat_counts.any() and repeat_counts.tolist() == [
        plain_measures(0, text)[5] for text in texts
    ]


def test_peak_memory_is_under_ten_times_input_size():
    texts = pa.array([f"{generate_text(1, 100_000)}\n" * 30])
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(tracking_pool := pa.proxy_memory_pool(default_pool))
    tracemalloc.start()
    try:
        metrics = [column.item() for column in quality.measure(texts)]
        peak_bytes = tracemalloc.get_traced_memory()[1] + tracking_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
    assert metrics == [3_000_000, 18_000_000, 0, 29, 3_000_000, 30, 0, 0]
    assert peak_bytes < 10 * texts.nbytes
