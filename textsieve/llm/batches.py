"""Helpers for running numpy and Arrow code on DataFrames in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textsieve.llm.rows import unique_column_name
from textsieve.llm.storage import ship_package

# Target input size a task processes at once. Temporary arrays can be tens of times larger.
SLICE_BYTES = 4 << 20
OUTPUT_ROWS = 10_000

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Iterable],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``source``.

    ``source`` must be a string or array column without nulls. It is the only column sent to Python.
    ``compute`` returns one sequence per new column. Existing columns of the same name are replaced.
    """
    ship_package(df.sparkSession)
    fields = list(arrow_schema(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                columns = [
                    _to_arrow_array(values, f.type)
                    for values, f in zip(compute(batch_slice), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
                # Workers are long-lived, and Arrow would retain its peak memory on top of the executor heap.
                pa.default_memory_pool().release_unused()

    # Catalyst would inline a deterministic UDF into each downstream filter and evaluate it twice.
    compute_udf = F.arrow_udf(compute_batches, schema).asNondeterministic()
    result_col = unique_column_name(df, "_computed")
    computed_df = df.withColumn(result_col, compute_udf(source)).drop(
        *(field.name for field in fields)
    )
    return computed_df.select("*", f"{result_col}.*").drop(result_col)


def _to_arrow_array(values: Iterable, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``transform`` that yields one sequence per column of ``schema``."""
    ship_package(df.sparkSession)
    fields = arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            if arrays := [
                _to_arrow_array(values, field.type)
                for values, field in zip(columns, fields)
            ]:
                yield pa.RecordBatch.from_arrays(arrays, schema=fields)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_partition, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a row-wise ``transform``, such as file I/O, through :func:`map_batches`.

    Output is flushed when its binary values reach ``SLICE_BYTES`` or it has ``OUTPUT_ROWS`` rows.
    """

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        buffer, buffered_bytes = [], 0
        for row in transform(rows):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffered_bytes >= SLICE_BYTES or len(buffer) >= OUTPUT_ROWS:
                yield zip(*buffer)
                buffer, buffered_bytes = [], 0
        yield zip(*buffer)

    return map_batches(df, transform_batches, schema)


def slice_bounds(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start row, row count) per slice of about ``target_bytes``. Values are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = lengths_to_offsets(sizes.to_numpy())[:-1] // (
        target_bytes // 4 if is_list else target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return zip(starts.tolist(), np.diff(starts, append=len(values)).tolist())


def iter_slices(values: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    if isinstance(values, pa.ChunkedArray):
        return (
            chunk_slice for chunk in values.chunks for chunk_slice in iter_slices(chunk)
        )
    return (values.slice(start, count) for start, count in slice_bounds(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into Unicode alphanumeric words, dictionary-encoded so each is processed once."""
    data, bounds = to_raw_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    in_word = _IS_WORD_BYTE.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = from_raw_bytes(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    distinct = words.dictionary.cast(pa.large_string())
    return EncodedWords(
        distinct, words.indices.to_numpy(), np.searchsorted(starts, bounds)
    )
