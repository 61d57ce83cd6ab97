"""A convolutional text classifier in numpy, based on Kim (EMNLP 2014).

A word vector is the sum of the hashed embeddings of the word and its prefixes, so unseen
inflections and compounds are still recognised. Filters of several widths are convolved over the
vectors, followed by global max pooling and a logistic output layer.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from textsieve.llm.batches import lengths_to_offsets, iter_slices, split_words

WORD_PARTS = (slice(None), slice(4), slice(6), slice(8))
EVIDENCE_STANDARD_ERRORS = 2.0
WINDOWS_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class Architecture:
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. Small datasets run extra epochs to reach ``least_steps``."""

    epochs: int = 3
    least_steps: int = 800
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 1.0
    weight_decay: float = 1e-3
    min_documents: int = 2
    seed: int = 7


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return one row per word with the hashes of the case-folded word and its prefixes."""
    casefolded = [word.casefold() for word in words.to_pylist()]
    columns = [
        np.array(
            [xxh32_intdigest(word[part].encode(), seed) for word in casefolded],
            np.uint32,
        )
        for seed, part in enumerate(WORD_PARTS)
    ]
    return np.column_stack(columns)


@dataclass
class ConvNet:
    """Text CNN. Hashes in ``buckets`` have their own embedding; others share a final zero row."""

    buckets: np.ndarray
    embeddings: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        np.savez(content := io.BytesIO(), **vars(self))
        return content.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "ConvNet":
        return cls(**np.load(io.BytesIO(content)))

    @property
    def width(self) -> int:
        """Maximum filter width.

        ``kernel`` is indexed by (offset, filter, dimension). Narrower filters are zero-padded.
        """
        return len(self.kernel)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating the text."""
        words = split_words(texts)
        vectors = self.embeddings[self.rows_of(_hash_words(words.distinct))].sum(axis=1)
        sequence, starts = self.padded(words.codes, np.diff(words.offsets))
        pooled = np.zeros((len(self.weights), len(texts)), np.float32)
        for batch_start in range(0, starts[-1], WINDOWS_AT_ONCE):
            batch_end = min(batch_start + WINDOWS_AT_ONCE, starts[-1])
            feature_maps = self.responses(
                vectors[sequence[batch_start : batch_end + self.width - 1]]
            )
            lo = starts.searchsorted(batch_start, "right") - 1
            hi = starts.searchsorted(batch_end)
            batch_max = np.maximum.reduceat(
                feature_maps, np.maximum(starts[lo:hi] - batch_start, 0), axis=1
            )
            pooled[:, lo:hi] = np.maximum(pooled[:, lo:hi], batch_max)
        return self.probability(pooled.T)

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's embedding row indices, followed by an entry for the padding token."""
        unknown_row = len(self.buckets)
        rows = self.buckets.searchsorted(hashes)
        rows[np.append(self.buckets, 0)[rows] != hashes] = unknown_row
        return np.vstack([rows, np.full(len(WORD_PARTS), unknown_row)])

    def padded(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes with padding (-1) around each text, and per-text window offsets."""
        sequence = np.insert(
            codes, np.repeat(lengths_to_offsets(lengths), self.width), -1
        )
        return sequence, lengths_to_offsets(lengths + self.width)

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve the filters over ``vectors``, returning one value per filter and window."""
        n_windows = len(vectors) - self.width + 1
        products = (
            kernel_slice @ vectors[i : i + n_windows].T
            for i, kernel_slice in enumerate(self.kernel)
        )
        return sum(products, self.kernel_bias[:, None])

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        # Use float64: in float32, the sum would depend on a text's position in the batch.
        return 0.5 + 0.5 * np.tanh(
            0.5 * (pooled.astype(np.float64) @ self.weights + self.bias)
        )


def train(
    texts: pa.Array | pa.ChunkedArray,
    labels: Sequence[int],
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> ConvNet:
    """Minimise log loss by backpropagation. If either class is missing, all scores are near 0."""
    rng = np.random.default_rng(schedule.seed)
    labels, (documents, hashes) = np.asarray(labels, np.float32), _index_words(texts)
    buckets, log_odds_bounds = _compute_log_odds_bounds(
        documents, hashes, labels, schedule.min_documents
    )
    net, kernel_mask = _initialise_net(buckets, log_odds_bounds, architecture, rng)
    if len(np.unique(labels)) < 2:
        net.weights[:] = 0
        return net
    rows = net.rows_of(hashes)
    dense_params = [net.kernel, net.kernel_bias, net.weights, net.bias]
    adam = _Adam(dense_params)
    steps = max(
        schedule.least_steps, schedule.epochs * len(labels) // schedule.batch_size
    )
    epochs = -(-steps * schedule.batch_size // len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    for step, batch in enumerate(
        order[: steps * schedule.batch_size].reshape(steps, -1)
    ):
        lr_scale = 1 - step / steps
        batch_docs = [documents[i] for i in batch]
        gradients, embedding_rows, embedding_grad = backpropagate(
            net, rows, batch_docs, labels[batch]
        )
        gradients[0] = (gradients[0] + schedule.weight_decay * net.kernel) * kernel_mask
        gradients[2] = gradients[2] + schedule.weight_decay * net.weights
        adam.step(gradients, schedule.learning_rate * lr_scale)
        np.subtract.at(
            net.embeddings,
            embedding_rows,
            schedule.embedding_rate * lr_scale * embedding_grad,
        )
        net.embeddings[-1] = 0
    return net


def build_untrained_net() -> ConvNet:
    return train(pa.array([], pa.string()), [])


def _index_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's word indices and the table of word hashes they index, built per slice."""
    documents = []
    tables = [np.empty((0, len(WORD_PARTS)), np.uint32)]
    for words in map(split_words, iter_slices(texts)):
        documents += np.split(words.codes + sum(map(len, tables)), words.offsets[1:-1])
        tables.append(_hash_words(words.distinct))
        pa.default_memory_pool().release_unused()
    return documents, np.concatenate(tables)


def backpropagate(
    net: ConvNet, rows: np.ndarray, documents: list[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute gradients of the mean log loss.

    Returns the dense parameter gradients, the affected embedding rows, and those rows' gradients.
    """
    sequence, starts = net.padded(
        np.concatenate(documents), np.array(list(map(len, documents)))
    )
    vectors = sum(net.embeddings.take(column, axis=0) for column in rows[sequence].T)
    feature_maps = net.responses(vectors)
    max_indices = np.array(
        [
            lo + feature_maps[:, lo:hi].argmax(axis=1)
            for lo, hi in zip(starts, starts[1:])
        ]
    )
    pooled = np.maximum(feature_maps[np.arange(len(feature_maps)), max_indices], 0)
    logit_grad = ((net.probability(pooled) - labels) / len(labels)).astype(np.float32)
    # Gradients flow only through the window selected by max pooling.
    feature_grad = logit_grad[:, None] * net.weights * (pooled > 0)
    windows = max_indices + np.arange(net.width)[:, None, None]
    kernel_grad = np.einsum("bf,wbfd->wfd", feature_grad, vectors[windows])
    vector_grad = np.einsum("bf,wfd->wbfd", feature_grad, net.kernel)
    dense_grads = [
        kernel_grad,
        feature_grad.sum(axis=0),
        logit_grad @ pooled,
        logit_grad.sum(keepdims=True),
    ]
    return dense_grads, rows[sequence[windows]], vector_grad[..., None, :]


def _compute_log_odds_bounds(
    documents: list[np.ndarray],
    hashes: np.ndarray,
    labels: np.ndarray,
    min_documents: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes found in at least ``min_documents`` documents, with their log-odds bounds.

    Each bound is a lower confidence bound on the hash's log odds ratio for label 1, clipped at 0.
    """
    sorted_hashes = np.sort(hashes, axis=None)
    buckets = np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )
    bucket_indices = buckets.searchsorted(hashes)
    doc_counts = np.zeros((2, len(buckets)), np.float32)
    for codes, label in zip(documents, labels):
        doc_counts[int(label), bucket_indices[codes]] += 1
    negative_counts, positive_counts = doc_counts + 0.5
    prior = np.log((doc_counts[1].sum() + 1) / (doc_counts[0].sum() + 1))
    margin = EVIDENCE_STANDARD_ERRORS * np.sqrt(
        1 / positive_counts + 1 / negative_counts
    )
    lower_bound = np.log(positive_counts / negative_counts) - prior - margin
    is_frequent = doc_counts.sum(axis=0) >= min_documents
    return buckets[is_frequent], np.maximum(lower_bound[is_frequent], 0)


def _initialise_net(
    buckets: np.ndarray,
    log_odds_bounds: np.ndarray,
    architecture: Architecture,
    rng: np.random.Generator,
) -> tuple[ConvNet, np.ndarray]:
    """Return a network initialised from the log-odds bounds, and a mask for its filter widths.

    Max pooling passes gradients to one window per text and filter. With random initialisation that
    would rarely be the informative one, so the first embedding dimension is set to the bounds and
    the filters start with positive weights on it.
    """
    widths = np.repeat(architecture.widths, architecture.filters_per_width)
    kernel_mask = (np.arange(widths.max())[:, None] < widths)[:, :, None]
    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, architecture.dimensions))
    embeddings[:-1, 0] = log_odds_bounds
    embeddings[-1] = 0
    kernel = rng.normal(0, 0.1, (*kernel_mask.shape[:2], architecture.dimensions))
    kernel[:, :, 0] = rng.uniform(0, 1, kernel_mask.shape[:2]) / widths
    dense_params = (
        kernel * kernel_mask,
        np.zeros(len(widths)),
        np.full(len(widths), 0.1),
        np.array([-4.0]),
    )
    return (
        ConvNet(
            buckets,
            *(param.astype(np.float32) for param in (embeddings, *dense_params)),
        ),
        kernel_mask,
    )


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
