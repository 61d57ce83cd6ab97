"""Wrap Hugging Face ``tokenizers`` as functions that encode Arrow text arrays to token ids.

The library encodes about 1-2 MB per second. GPT-2 and CLIP style tokens never cross the chunk
boundaries of :mod:`textsieve.llm.chunks`, so for those two families each distinct chunk is encoded
only once. All other tokenizers encode whole texts.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from textsieve.llm.batches import (
    to_list_array,
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    slice_bounds,
)
from textsieve.llm.chunks import ChunkEncoder

CHUNKS_PER_CALL = 256
ID_LIST_TYPE = pa.list_(pa.int32())

# Normalizer and pre-tokenizer configs used by CLIP-style tokenizers.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

Encoder = Callable[[pa.Array], pa.ListArray]


class TokenisedDocuments(NamedTuple):
    """A batch of consecutive documents: nullable document ids, token counts and flat token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def tokenise(
    batches: Iterator[pa.RecordBatch], encode: Encoder, eos_id: int
) -> Iterator[TokenisedDocuments]:
    """Tokenise ``doc_id`` and ``text`` rows a few MB at a time, appending ``eos_id`` to each."""
    for batch in batches:
        for offset, n_rows in slice_bounds(batch["text"]):
            id_lists = encode(batch["text"].slice(offset, n_rows))
            lengths = id_lists.value_lengths().to_numpy()
            ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(lengths), eos_id)
            yield TokenisedDocuments(
                batch["doc_id"].slice(offset, n_rows), lengths + 1, ids
            )


def coalesce_batches(
    batches: Iterator[TokenisedDocuments], min_tokens: int
) -> Iterator[TokenisedDocuments]:
    """Merge consecutive batches until each has at least ``min_tokens``. The last may be smaller."""
    for first_batch in batches:
        buffer = [first_batch]
        n_tokens = len(first_batch.ids)
        while n_tokens < min_tokens and (batch := next(batches, None)):
            buffer.append(batch)
            n_tokens += len(batch.ids)
        doc_ids, lengths, ids = zip(*buffer)
        yield TokenisedDocuments(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
        )


def ids_to_bytes(ids: np.ndarray) -> np.ndarray:
    """Serialise token ids as little-endian 32-bit integers."""
    return ids.astype("<i4", copy=False).view(np.uint8)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Build an encoder from a tokenizer's JSON definition, cached per Python worker.

    The encoder adds no special tokens and treats any that appear in the input as ordinary text.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_like_gpt2(config):
        return _make_byte_encoder(tokenizer)
    if _splits_into_words(config):
        return _make_word_encoder(tokenizer, config["model"]["end_of_word_suffix"])
    return lambda texts: _encode_individually(tokenizer, texts.to_pylist())


def _encode_individually(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array([encode([text])[0].ids for text in texts], ID_LIST_TYPE)


def _batch_chunks(chunks: list[str]) -> list[list[str]]:
    return [
        chunks[i : i + CHUNKS_PER_CALL] for i in range(0, len(chunks), CHUNKS_PER_CALL)
    ]


def _build_token_lookup(
    tokenizer: Tokenizer, value_fn: Callable[[str], int]
) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    lookup = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lookup[list(vocabulary.values())] = list(map(value_fn, vocabulary))
    return lookup


def _make_byte_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a byte-level encoder. With one character per byte, token lengths locate chunk ends."""
    token_lengths = _build_token_lookup(tokenizer, len)
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        ids = np.concatenate(
            [
                np.array(encode([batch])[0].ids, np.int32)
                for batch in _batch_chunks(chunks)
            ]
        )
        chunk_offsets = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        return to_list_array(
            ids, lengths_to_offsets(token_lengths[ids]).searchsorted(chunk_offsets)
        )

    return ChunkEncoder(encode_chunks)


def _make_word_encoder(tokenizer: Tokenizer, suffix: str) -> Encoder:
    """Build a CLIP-style encoder. ``suffix`` marks each word's end, so words can be batched."""
    is_word_end = _build_token_lookup(tokenizer, lambda token: token.endswith(suffix))

    def encode_words(words: list[str]) -> pa.ListArray:
        ids = _encode_individually(tokenizer, [" ".join(words)]).flatten().to_numpy()
        word_ends = np.flatnonzero(is_word_end[ids]) + 1
        # Normalisation can split a word in two, e.g. at the dot of a capital "İ".
        if len(word_ends) != len(words):
            return _encode_individually(tokenizer, words)
        return to_list_array(ids, np.append(0, word_ends))

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        is_word = np.array([chunk.lstrip(" ").isalpha() for chunk in chunks], bool)
        words, non_words = (
            [chunks[i] for i in np.flatnonzero(mask)] for mask in (is_word, ~is_word)
        )
        id_lists = [
            *map(encode_words, _batch_chunks(words)),
            _encode_individually(tokenizer, non_words),
        ]
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.argsort(~is_word, kind="stable"))
        )

    encode = ChunkEncoder(encode_chunks)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        data, offsets = to_raw_bytes(texts)
        without_newlines = np.where(data == ord("\n"), ord(" "), data)
        return encode(from_raw_bytes(without_newlines, offsets))

    return encode_texts


def _is_context_free(config: dict) -> bool:
    """Return whether a pre-token always encodes to the same ids."""
    only_special = all(token["special"] for token in config.get("added_tokens", []))
    return only_special and not config["model"].get("dropout")


def _splits_like_gpt2(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, ["continuing_subword_prefix", "end_of_word_suffix"]))
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and _is_context_free(config)
    )


def _splits_into_words(config: dict) -> bool:
    model = config["model"]
    return (
        (config.get("normalizer") or {}).get("normalizers") == WORD_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers") == WORD_SPLITTERS
        and bool(suffix := model.get("end_of_word_suffix"))
        and all(
            character + suffix in model["vocab"] for character in ByteLevel.alphabet()
        )
        and _is_context_free(config)
    )
