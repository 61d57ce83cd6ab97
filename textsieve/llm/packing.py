"""Pack tokenised documents into as few fixed-length sequences as possible.

Each task tokenises its input partition, writes the document pieces to files and reports a
histogram of piece lengths per file. Only the aggregated histogram is collected to the driver, where
:mod:`textsieve.llm.complements` builds a packing plan for the whole corpus. A piece's rank among
pieces of the same length then determines its sequence and offset, so token ids are shuffled only
once, to group them by sequence.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import storage
from textsieve.llm.batches import (
    to_list_array,
    from_raw_bytes,
    map_batches,
    lengths_to_offsets,
    to_raw_bytes,
)
from textsieve.llm.complements import PackingPattern, plan_sequences
from textsieve.llm.encoders import (
    TokenisedDocuments,
    coalesce_batches,
    load_encoder,
    ids_to_bytes,
    tokenise,
)
from textsieve.llm.rows import text_or_empty

SEQUENCE_TOKENS = 2048
FILE_TOKENS = 1 << 23
PIECES_PER_BATCH = 1024
PADDED_TOKENS_PER_BATCH = 1 << 19
ID_BYTES = 4

FILES_SCHEMA = "file string, lengths array<int>, pieces array<long>"
PLACED_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
PADDED_SCHEMA = "sequence_id long, input_ids array<int>, segment_ids array<int>, position_ids array<int>"


def pack_documents(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Pack documents into rows of zero-based ``sequence_id``, ``pieces`` and token ``ids``.

    Each document's ``text`` is tokenised in full and terminated with ``eos_id``. Only documents
    longer than a sequence are split, into full-length pieces and a remainder. Each piece records
    its ``doc_id``, ``piece`` index, ``start`` in the document, ``length`` and ``offset`` in the
    sequence. Token ids are unpadded little-endian 32-bit integers. The pieces are staged in a new
    ``folder``.

    Null or empty text is encoded as just ``eos_id``. Duplicate rows and rows with null or
    duplicate ids are all packed, other columns are ignored, and empty input yields no sequences.
    The placement of equal-length pieces depends on the input file layout, but the sequence count
    does not. A task needs memory for ``file_tokens`` ids plus a few tens of times the size of its
    longest text.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")

    def write_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        file_batches = coalesce_batches(
            tokenise(batches, load_encoder(tokenizer_config), eos_id), file_tokens
        )
        for file_id, documents in zip(storage.task_output_ids(), file_batches):
            pieces = _split_into_pieces(documents, sequence_tokens)
            file_name = storage.write_parquet_file(
                pieces, folder, f"pieces-{file_id:014x}"
            )
            lengths, counts = np.unique(pieces["length"], return_counts=True)
            yield [file_name], [lengths], [counts]

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    files = storage.commit_files(
        map_batches(texts, write_pieces, FILES_SCHEMA), f"{folder}/_files"
    )
    counts = files.selectExpr(
        "file", "inline(arrays_zip(lengths, pieces)) AS (length, pieces)"
    )
    histogram = np.zeros(sequence_tokens + 1, np.int64)
    for length, num_pieces in counts.groupBy("length").sum("pieces").collect():
        histogram[length] = num_pieces
    placement_index = PlacementIndex(plan_sequences(histogram), sequence_tokens)

    # Each window partition has at most one row per file, however many pieces share that length.
    preceding_count = (
        "sum(pieces) OVER (PARTITION BY length ORDER BY file) - pieces AS earlier"
    )
    ranks = counts.selectExpr("file", "length", preceding_count).groupBy("file")
    file_ranks = ranks.agg(F.collect_list(F.struct("length", "earlier")).alias("ranks"))
    tasks = storage.repartition_work(
        storage.commit_files(file_ranks, f"{folder}/_ranks"), "file"
    )
    return _assemble_sequences(
        map_batches(
            tasks, partial(_place_pieces, folder, placement_index), PLACED_SCHEMA
        )
    )


def _split_into_pieces(documents: TokenisedDocuments, capacity: int) -> pa.Table:
    num_pieces = -(-documents.lengths // capacity)
    doc_index = np.repeat(np.arange(len(num_pieces)), num_pieces)
    piece_index = np.arange(len(doc_index)) - lengths_to_offsets(num_pieces)[doc_index]
    length = np.minimum(documents.lengths[doc_index] - piece_index * capacity, capacity)
    return pa.table(
        {
            "doc_id": documents.doc_ids.take(doc_index),
            "piece": piece_index,
            "start": piece_index * capacity,
            "length": length,
            "ids": to_list_array(documents.ids, lengths_to_offsets(length)),
        }
    )


class PlacementIndex:
    """Slots of a packing plan, sorted by length for lookup by a piece's length and rank."""

    def __init__(self, patterns: list[PackingPattern], capacity: int):
        first_sequence_ids = lengths_to_offsets(
            [pattern.repeats for pattern in patterns]
        )
        runs = sorted(
            (length, first_sequence_id, offset, repeats)
            for (lengths, repeats), first_sequence_id in zip(
                patterns, first_sequence_ids
            )
            for length, offset in zip(lengths, lengths_to_offsets(lengths))
        )
        lengths, self._sequences, self._offsets, repeats = (
            np.array(runs, np.int64).reshape(-1, 4).T
        )
        self._run_starts = lengths_to_offsets(repeats)
        self.first_of_length = self._run_starts[
            lengths.searchsorted(np.arange(capacity + 1))
        ]

    def at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset for each slot index in ``places``."""
        run = self._run_starts.searchsorted(places, "right") - 1
        return self._sequences[run] + places - self._run_starts[run], self._offsets[run]


def _place_pieces(
    folder: str, places: PlacementIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    for file_name, ranks in (
        row for batch in batches for row in zip(batch["file"], batch["ranks"])
    ):
        first_slots = places.first_of_length.copy()
        first_slots[ranks.values.field("length")] += ranks.values.field(
            "earlier"
        ).to_numpy()
        with storage.open_file(f"{folder}/{file_name}") as source:
            parquet_file = pq.ParquetFile(source)
            lengths = parquet_file.read(["length"], use_threads=False)[
                "length"
            ].to_numpy()
            remaining_slots = first_slots[lengths] + _count_prior_occurrences(lengths)
            for pieces in parquet_file.iter_batches(
                PIECES_PER_BATCH, use_threads=False
            ):
                batch_slots, remaining_slots = np.split(remaining_slots, [len(pieces)])
                byte_offsets = (
                    lengths_to_offsets(pieces["length"].to_numpy()) * ID_BYTES
                )
                ids = from_raw_bytes(
                    ids_to_bytes(pieces["ids"].flatten().to_numpy()), byte_offsets
                )
                yield *pieces.drop_columns("ids").columns, *places.at(batch_slots), ids


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier elements with the same value."""
    order = np.argsort(values, kind="stable")
    return np.argsort(order) - values[order].searchsorted(values)


def _assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Group pieces by sequence. They rarely share a task, so map-side aggregation is skipped."""
    metadata_cols = ["doc_id", "piece", "start", "length", "offset"]
    part = F.struct("offset", F.struct(*metadata_cols).alias("piece"), "ids")
    sequences = placed_pieces.repartition("sequence_id").groupBy("sequence_id")
    return sequences.agg(F.sort_array(F.collect_list(part)).alias("parts")).selectExpr(
        "sequence_id",
        "parts.piece AS pieces",
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_documents` into one row per piece, with its ``ids``."""
    piece_token_ids = F.expr(
        f"substring(ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})"
    )
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_token_ids
    )


def pad_sequences(
    sequences: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Convert each row from :func:`pack_documents` to three fixed-length arrays for training.

    ``input_ids`` is right-padded with ``pad_id``. ``segment_ids`` numbers the pieces from 1 so that
    attention and loss can be masked per piece, and ``position_ids`` restarts at 0 for each piece.
    Both are 0 at padding positions. The job fails if a sequence exceeds ``sequence_tokens``.
    """
    projected = sequences.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), "ids"
    )
    return map_batches(
        projected, partial(_pad_batches, pad_id, sequence_tokens), PADDED_SCHEMA
    )


def _pad_batches(
    pad_id: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    chunk_size = max(PADDED_TOKENS_PER_BATCH // width, 1)
    for chunk in (
        batch.slice(i, chunk_size)
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        data, byte_offsets = to_raw_bytes(chunk["ids"])
        token_counts = np.diff(byte_offsets) // ID_BYTES
        if token_counts.max() > width:
            raise ValueError(
                f"A sequence has {token_counts.max()} ids, which is more than {width}"
            )
        lengths = chunk["lengths"].flatten().to_numpy()
        segment_ids = np.repeat(
            _positions_within_runs(chunk["lengths"].value_lengths().to_numpy()) + 1,
            lengths,
        )
        padded = np.zeros((3, len(chunk), width), np.int32)
        padded[0] = pad_id
        token_mask = np.arange(width) < token_counts[:, None]
        padded[:, token_mask] = (
            data.view("<u4"),
            segment_ids,
            _positions_within_runs(lengths),
        )
        row_offsets = np.arange(len(chunk) + 1) * width
        yield chunk["sequence_id"], *(
            to_list_array(values.ravel(), row_offsets) for values in padded
        )


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    starts = lengths_to_offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)
