"""Tests for the toxicity classifier's gradients, held-out accuracy and threshold calibration."""

import copy
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh32_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    write_data,
)
from tests.support import assert_rows_equal, reference_auc, rows
from textsieve.llm import convnet, queries, toxicity
from textsieve.runtime import dataframe_from_rows

# Synthetic texts. Every fourth one contains an invented insult and is labelled toxic.
LABELS = [int(n % 4 == 0) for n in range(400)]
TEXTS = [
    f"{generate_text(n, 20)} {'Grobnik!' * toxic} {generate_text(-n, 9)}"
    for n, toxic in enumerate(LABELS)
]


@pytest.fixture(scope="module")
def net():
    return convnet.train(pa.array(TEXTS), LABELS)


def test_insult_is_detected_at_any_position_and_stem_raises_score(net, monkeypatch):
    long_text = generate_text(999, 50_000)
    texts = pa.array(
        ["", long_text, f"{long_text} grobnik", f"“GROBNIK” {long_text}", "grobniks"]
    )
    scores = net.score(texts)
    assert (scores[:4] >= 0.7).tolist() == [False, False, True, True]
    assert scores[4] > 10 * scores[0]
    monkeypatch.setattr(convnet, "WINDOWS_AT_ONCE", 997)
    assert [net.score(texts[i : i + 1])[0] for i in range(5)] == pytest.approx(
        scores, abs=1e-5
    )


def test_wider_filters_learn_word_order():
    texts = [
        f"{generate_text(n, 4)} {'you grobnik' if n % 2 else 'grobnik you'}"
        for n in range(500)
    ]
    labels = [n % 2 for n in range(500)]
    net = convnet.train(pa.array(texts[:400]), labels[:400])
    assert np.mean((net.score(pa.array(texts[400:])) >= 0.5) == labels[400:]) > 0.95


def test_gradients_match_finite_differences(net):
    rng, net = np.random.default_rng(0), copy.deepcopy(net)
    param_names = ["kernel", "kernel_bias", "weights", "bias", "embeddings"]
    for name in param_names:
        setattr(net, name, rng.normal(0, 0.2, getattr(net, name).shape))
    word_rows = rng.integers(0, 50, (30, len(convnet.WORD_PARTS)))
    texts = [rng.integers(0, 29, n) for n in (0, 1, 12)]
    labels = np.array([0.0, 1.0, 1.0])

    def compute_loss():
        sequence, starts = net.padded(
            np.concatenate(texts), np.array(list(map(len, texts)))
        )
        activations = net.responses(net.embeddings[word_rows[sequence]].sum(axis=1))
        p = net.probability(
            np.maximum(np.maximum.reduceat(activations, starts[:-1], axis=1), 0).T
        )
        return -np.mean(np.log(np.where(labels, p, 1 - p)))

    dense_grads, row_indices, row_grads = convnet.backpropagate(
        net, word_rows, texts, labels
    )
    np.add.at(embedding_grads := np.zeros_like(net.embeddings), row_indices, row_grads)
    for name, gradient in zip(param_names, [*dense_grads, embedding_grads]):
        direction = rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        setattr(net, name, getattr(net, name) + 1e-7 * direction)
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-3
        )


def reference_score(net, text):
    embeddings_by_hash = dict(zip(net.buckets.tolist(), net.embeddings))
    default_embedding = net.embeddings[-1]

    def embed_word(word):
        parts = enumerate([word, word[:4], word[:6], word[:8]])
        return sum(
            embeddings_by_hash.get(xxh32_intdigest(p.encode(), n), default_embedding)
            for n, p in parts
        )

    padding = [default_embedding] * net.width
    log_odds = net.bias[0]
    vectors = [
        *padding,
        *map(embed_word, re.findall(r"[^\W_]+", text.casefold())),
        *padding,
    ]
    for f, weight in enumerate(net.weights):
        activations = (
            net.kernel_bias[f]
            + sum(net.kernel[k, f] @ vectors[start + k] for k in range(net.width))
            for start in range(len(vectors) - net.width + 1)
        )
        log_odds += weight * max(0, *activations)
    return 1 / (1 + math.exp(-log_odds))


def test_scores_match_reference_forward_pass(net):
    texts = ["", "Grobnik", "né_grobniks, 12 😀", *TEXTS[:9]]
    reloaded = convnet.ConvNet.from_bytes(net.to_bytes())
    expected = [reference_score(net, text) for text in texts]
    assert reloaded.score(pa.array(texts)) == pytest.approx(expected, rel=1e-4)


def test_thresholds_are_per_language_and_shrink_to_pooled_for_rare_languages(spark):
    class_scores = {
        "shy": (0.05, 0.405),
        "loud": (0.855, 0.99),
        "usual": (0.1, 0.9),
        None: (0.1, 0.9),
    }
    examples = [
        (lang, score, y)
        for lang in class_scores
        for y, score in enumerate(class_scores[lang])
    ] * 200
    examples += [("rare", 0.001, 0), ("rare", 0.02, 1)]
    examples_df = dataframe_from_rows(
        spark, examples, "lang string, score double, label int"
    )
    thresholds_df, pooled = toxicity.calibrate_thresholds(examples_df)
    thresholds = dict(rows(thresholds_df.drop("examples")))
    assert (
        thresholds.pop("rare") == pytest.approx(pooled, abs=0.02) and 0.1 < pooled < 0.9
    )
    assert list(thresholds) == ["loud", "shy", "usual"]
    assert all(
        class_scores[lang][0] < threshold < class_scores[lang][1]
        for lang, threshold in thresholds.items()
    )
    thresholds_df, pooled = toxicity.calibrate_thresholds(
        examples_df.filter("label = 1")
    )
    assert thresholds_df.isEmpty() and pooled == toxicity.DEFAULT_THRESHOLD


def test_calibration_scores_are_out_of_fold_without_duplicate_leakage(spark):
    # Labels that can be memorised but not predicted.
    texts = [" ".join(f"{k}x{n}" for k in range(3)) for n in range(100)]
    docs_df = make_documents_df(spark, enumerate(texts * 6))
    labels_df = dataframe_from_rows(
        spark, [(n, n % 2) for n in range(600)], "doc_id bigint, toxic int"
    )
    model, cross_scores_df = toxicity.fit_classifier(docs_df, labels_df)
    scores = model.score(pa.array(texts))
    assert reference_auc(scores[1::2].tolist(), scores[::2].tolist()) > 0.95
    hash_labels_df = docs_df.selectExpr(
        "xxhash64(text) AS text_hash", "doc_id % 2 AS label"
    ).distinct()
    out_of_fold_rows = rows(
        cross_scores_df.join(hash_labels_df, "text_hash").select(
            "label", "unseen_score"
        )
    )
    clean, toxic = (
        [score for y, score in out_of_fold_rows if y == label] for label in (0, 1)
    )
    assert len(out_of_fold_rows) == 600 and reference_auc(toxic, clean) < 0.7


def test_held_out_documents_are_scored_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(
        rows(
            spark.read.parquet(f"{sample_dir}/labels.parquet").select("doc_id", "toxic")
        )
    )
    result = rows(queries.score_toxicity(spark, sample_dir))
    held_out_ids = {
        row[0] for row in result if zlib.crc32(str(row[0]).encode()) % 3 == 1
    }
    assert all(
        row[1] == (row[0] in held_out_ids) and row[3] == (row[2] >= 0.7)
        for row in result
    )
    clean, toxic = (
        [row[2] for row in result if row[1] and true_labels.get(row[0]) == y]
        for y in (0, 1)
    )
    assert reference_auc(toxic, clean) > 0.9 and all(row[5] for row in result)
    assert (
        np.mean(np.array(toxic) >= 0.7) > 0.7 and np.mean(np.array(clean) >= 0.7) < 0.03
    )

    flipped_labels = [
        (i, None, 1 - y if i in held_out_ids else y) for i, y in true_labels.items()
    ]
    texts = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    rescored_df = queries.score_toxicity(
        spark, write_data(spark, tmp_path, texts, flipped_labels)
    )
    assert_rows_equal(
        rescored_df.select("doc_id", "score"), [(row[0], row[2]) for row in result]
    )


def test_keeps_edge_case_rows_and_drops_toxic_rows_even_with_null_id(spark):
    labelled_rows = [(100 + n, text, "en") for n, text in enumerate(TEXTS)]
    labels = [
        *((100 + n, y) for n, y in enumerate(LABELS)),
        (None, 1),
        (4, None),
        (5, 7),
        (100, 0),
    ]
    labels_df = dataframe_from_rows(spark, labels, "doc_id bigint, toxic int")
    toxic_rows = [(None, "grobnik"), (6, "you grobnik")]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *toxic_rows, *labelled_rows], clashing=True
    )
    filtered_df = toxicity.drop_toxic(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    clean_rows = [row[:2] for row, y in zip(labelled_rows, LABELS) if not y]
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [*EDGE_CASE_DOCUMENTS, *clean_rows]
    )

    for limits in [{"max_documents": 30}, {"max_bytes": 30_000}]:
        assert (
            0
            < toxicity.fit_classifier(docs_df, labels_df, **limits).cross_scores.count()
            < 150
        )


@pytest.mark.parametrize("pairs", [EDGE_CASE_DOCUMENTS, []])
def test_rejects_nothing_without_labels(spark, tmp_path, pairs):
    result_df = queries.score_toxicity(spark, write_data(spark, tmp_path, pairs))
    assert_rows_equal(
        result_df.select("doc_id", "predicted", "rejected"),
        [(i, 0, False) for i, _ in pairs],
    )
