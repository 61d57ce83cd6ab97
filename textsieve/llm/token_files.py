"""Read and write a corpus's token ids as entropy-coded files, ordered by ``doc_id``.

A file consists of ``MAGIC`` followed by frames, each with a length, a CRC-32 and a payload, all
little-endian. The first frame is the static frequency table shared by the file's blocks. Each
later frame is an independently decodable block of whole documents: ``BLOCK_HEADER``, then the
document ids, null flags and token counts, the initial lane states and the encoded words.

The ``_checkpoints`` table in the same directory records each block's location and global token
offset, which allows parallel decoding and random access. File paths are relative to the
directory, so it can be copied or moved.
"""

import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import rans, storage
from textsieve.llm.batches import (
    to_list_array,
    from_raw_bytes,
    map_batches,
    lengths_to_offsets,
)
from textsieve.llm.encoders import (
    TokenisedDocuments,
    coalesce_batches,
    load_encoder,
    ids_to_bytes,
    tokenise,
)
from textsieve.llm.rows import text_or_empty
from textsieve.operators.ordered import running_totals

MAGIC = b"TSRANS01"
FRAME_HEADER = struct.Struct("<QI")
# Document count, lane count, encoded word count, and the CRC-32 of the decoded token ids.
BLOCK_HEADER = struct.Struct("<IIQI")

FILE_TOKENS = 1 << 24
BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 16

BLOCK_MANIFEST_SCHEMA = (
    "block_no long, file string, offset long, n_documents long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    eos_id: int,
    file_tokens: int = FILE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``eos_id``, and write the ids to a new ``directory``.

    Texts are range-partitioned by ``doc_id`` in one shuffle; each task buffers about
    ``file_tokens`` ids at a time. A null or empty text encodes to just ``eos_id``, and special
    token strings are treated as ordinary text. Null document ids sort first, duplicate ids are
    ordered by text hash, and other columns are ignored. Returns the checkpoints table, which is
    empty for empty input.
    """
    directory = storage.qualify_path(docs.sparkSession, directory)
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")
    tiebreakers = {
        "text_hash": F.xxhash64("text"),
        "copy": F.monotonically_increasing_id(),
    }
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .select("doc_id", "text")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        tokenised = tokenise(batches, load_encoder(tokenizer_config), eos_id)
        block_ids = storage.task_output_ids()
        for documents in coalesce_batches(tokenised, file_tokens):
            yield zip(*_write_file(directory, documents, block_tokens, block_ids))

    manifest = map_batches(sorted_docs, write_partition, BLOCK_MANIFEST_SCHEMA)
    checkpoints = running_totals(manifest, [], "block_no", ["n_tokens"]).selectExpr(
        "n_tokens_through - n_tokens AS start",
        "n_tokens",
        "n_documents",
        "file",
        "offset",
    )
    return storage.commit_files(checkpoints, f"{directory}/_checkpoints")


def _write_file(
    directory: str,
    documents: TokenisedDocuments,
    block_tokens: int,
    block_ids: Iterator[int],
) -> list[tuple]:
    doc_ids, lengths, token_ids = documents
    offsets = lengths_to_offsets(lengths)
    block_starts = np.flatnonzero(
        np.diff(offsets[:-1] // block_tokens, prepend=-1)
    ).tolist()
    blocks = [
        TokenisedDocuments(
            doc_ids[start:end],
            lengths[start:end],
            token_ids[offsets[start] : offsets[end]],
        )
        for start, end in itertools.pairwise([*block_starts, len(lengths)])
    ]
    vocab_size = int(token_ids.max()) + 1
    counts = sum(np.bincount(block.ids, minlength=vocab_size) for block in blocks)
    table = rans.FrequencyTable.from_counts(counts)
    file = storage.StagedFile(directory)
    file.write(MAGIC + _frame(zlib.compress(table.frequencies.astype("<u4").tobytes())))
    entries = []
    for block in blocks:
        entries.append((next(block_ids), file.size, len(block.lengths), len(block.ids)))
        file.write(_frame(pack_block(block, table)))
    file.publish(name := f"tokens-{entries[0][0]:014x}-{file.checksum:08x}.rans")
    return [(block_id, name, *rest) for block_id, *rest in entries]


def _frame(payload: bytes) -> bytes:
    return FRAME_HEADER.pack(len(payload), zlib.crc32(payload)) + payload


def _read_frame(file: pa.NativeFile, offset: int) -> bytes:
    length, checksum = FRAME_HEADER.unpack(file.read_at(FRAME_HEADER.size, offset))
    payload = file.read_at(min(length, file.size()), offset + FRAME_HEADER.size)
    if len(payload) != length or zlib.crc32(payload) != checksum:
        raise ValueError(
            f"The frame at byte {offset} of a token file fails its checksum"
        )
    return payload


def pack_block(block: TokenisedDocuments, table: rans.FrequencyTable) -> bytes:
    states, words = rans.encode(block.ids, table)
    checksum = zlib.crc32(ids_to_bytes(block.ids))
    arrays = (
        block.doc_ids.fill_null(0).to_numpy().astype("<i8"),
        block.doc_ids.is_null().to_numpy(zero_copy_only=False),
        block.lengths.astype("<u4"),
        states.astype("<u8"),
        words.astype("<u4"),
    )
    header = BLOCK_HEADER.pack(len(block.lengths), len(states), len(words), checksum)
    return header + b"".join(array.tobytes() for array in arrays)


def unpack_block(payload: bytes, table: rans.FrequencyTable) -> TokenisedDocuments:
    n_docs, n_lanes, n_words, checksum = BLOCK_HEADER.unpack_from(payload)
    arrays, offset = [], BLOCK_HEADER.size
    for dtype, count in [
        ("<i8", n_docs),
        ("?", n_docs),
        ("<u4", n_docs),
        ("<u8", n_lanes),
        ("<u4", n_words),
    ]:
        arrays.append(np.frombuffer(payload, dtype, count, offset).copy())
        offset += arrays[-1].nbytes
    doc_ids, is_null, lengths, states, words = arrays
    token_ids = rans.decode(states, words, int(lengths.sum()), table)
    if zlib.crc32(ids_to_bytes(token_ids)) != checksum:
        raise ValueError("The decoded ids of a block fail their checksum")
    return TokenisedDocuments(pa.array(doc_ids, mask=is_null), lengths, token_ids)


def read_token_files(
    spark: SparkSession, directory: str, packed: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    With ``packed``, ``ids`` is a binary column of little-endian 32-bit integers, suitable for a
    data loader. A corrupt file fails the job.
    """
    directory = storage.qualify_path(spark, directory)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        checkpoints = (row for batch in batches for row in batch.to_pylist())
        for name, file_checkpoints in itertools.groupby(
            checkpoints, lambda row: row["file"]
        ):
            for start, block in _read_blocks(f"{directory}/{name}", file_checkpoints):
                offsets = lengths_to_offsets(block.lengths)
                if packed:
                    token_ids = from_raw_bytes(ids_to_bytes(block.ids), offsets * 4)
                else:
                    token_ids = to_list_array(block.ids, offsets)
                yield block.doc_ids, start + offsets[:-1], block.lengths, token_ids

    checkpoints = spark.read.parquet(f"{directory}/_checkpoints").select(
        "file", "offset", "start"
    )
    work_items = storage.repartition_work(
        checkpoints, "start", rows_per_task=BLOCKS_PER_TASK
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        work_items,
        decode_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def _read_blocks(
    path: str, checkpoints: Iterable[dict]
) -> Iterator[tuple[int, TokenisedDocuments]]:
    with storage.open_file(path) as file:
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        frequencies = np.frombuffer(
            zlib.decompress(_read_frame(file, len(MAGIC))), "<u4"
        )
        table = rans.FrequencyTable(frequencies)
        for checkpoint in checkpoints:
            yield checkpoint["start"], unpack_block(
                _read_frame(file, checkpoint["offset"]), table
            )
