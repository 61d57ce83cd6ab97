"""Store labelled vectors as Hilbert-ordered Parquet blocks with zone maps.

Each block is a row group. Its zone map holds the bounding box of its vectors, its label range and
its minimum id. Interval arithmetic on the box bounds the inner product of a query with every
vector in the block, so a search can prune blocks using only the ``_zones`` table.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import storage
from textsieve.llm.batches import from_raw_bytes, map_batches, with_computed_columns
from textsieve.llm.hilbert import hilbert_keys
from textsieve.sources.folders import is_committed

SCALE = 256
BLOCK_ROWS = 1024
FILE_COMPONENTS = 1 << 22

# Target Hilbert key size in bits, subject to a per-axis cap.
KEY_BITS = 128
MAX_AXIS_BITS = 16

ZONE_MAP_SCHEMA = (
    "block long, file string, row_group int, low array<long>, high array<long>,"
    " low_label long, high_label long, low_id long"
)


class HilbertCurve(NamedTuple):
    """A Hilbert curve over the bounding box from ``low`` to ``high``."""

    low: np.ndarray
    high: np.ndarray

    def keys(self, vectors: pa.ListArray) -> list[pa.Array]:
        dimensions = len(self.low)
        bits = min(-(-KEY_BITS // dimensions), MAX_AXIS_BITS)
        normalised = (as_matrix(vectors, dimensions) - self.low) / (
            self.high - self.low + 1
        )
        keys = hilbert_keys(np.clip(normalised * 2**bits, 0, 2**bits - 1), bits)
        return [from_raw_bytes(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])]

    def with_keys(self, vectors: DataFrame) -> DataFrame:
        return with_computed_columns(vectors, F.col("vector"), self.keys, "key binary")


class BlockIndex(NamedTuple):
    folder: str
    curve: HilbertCurve
    zones: DataFrame


class Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id``, ``label`` and a ``vector`` quantised as ``floor(component * scale)``.

    Rows with a null id, label or embedding, or a null or non-finite component, are dropped.
    """
    finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & finite
    ).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "vector"
        ),
    )


def as_matrix(
    lists: pa.ListArray | pa.ChunkedArray, width: int, fill: int = 0
) -> np.ndarray:
    """Convert integer lists to matrix rows, truncating or padding each to ``width``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    matrix = np.full((len(lists), max(width, lengths.max())), fill, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def write_blocks(
    vectors: DataFrame, folder: str, block_rows: int = BLOCK_ROWS
) -> BlockIndex:
    """Write the output of :func:`quantise` as an index in a new ``folder``, using one shuffle.

    Short vectors are treated as zero-padded. Duplicate vectors are ordered by id and distributed
    across tasks and blocks like any other rows, so they do not cause skew.
    """
    folder = storage.qualify_path(vectors.sparkSession, folder)
    curve = _fit_hilbert_curve(vectors)
    sort_cols = "key", "vec_id", "copy"
    sorted_df = (
        curve.with_keys(vectors)
        .withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("vec_id", "label", "vector")
    )
    write = partial(_write_files, folder, len(curve.low), block_rows)
    zones = storage.commit_files(
        map_batches(sorted_df, write, ZONE_MAP_SCHEMA), f"{folder}/_zones"
    )
    return BlockIndex(folder, curve, zones)


def read_blocks(spark: SparkSession, folder: str) -> BlockIndex:
    """Load an index committed by :func:`write_blocks`, even if it was copied to another path.

    No blocks are read, because the zone map corners have the same bounding box as the vectors.
    """
    folder = storage.qualify_path(spark, folder)
    if not is_committed(spark, f"{folder}/_zones"):
        raise FileNotFoundError(f"There is no finished index at {folder}")
    zones = spark.read.schema(ZONE_MAP_SCHEMA).parquet(f"{folder}/_zones")
    corners = zones.select(F.explode(F.array("low", "high")).alias("vector"))
    return BlockIndex(folder, _fit_hilbert_curve(corners), zones)


def _fit_hilbert_curve(vectors: DataFrame) -> HilbertCurve:
    """Fit a curve to the vectors' bounding box, collecting only one row per dimension."""
    components = vectors.select(F.posexplode("vector").alias("axis", "value"))
    bounds = sorted(
        components.groupBy("axis").agg(F.min("value"), F.max("value")).collect()
    )
    _, low, high = np.array(bounds or [(0, 0, 0)], np.float64).T
    return HilbertCurve(low, high)


def _write_files(
    folder: str, dimensions: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    output_ids = storage.task_output_ids()
    file_rows = max(FILE_COMPONENTS // (dimensions * block_rows), 1) * block_rows
    for table in _rebatch_as_tables(batches, file_rows):
        offsets = np.arange(0, len(table), block_rows)
        block_ids = [next(output_ids) for _ in offsets]
        stem = f"vectors-{block_ids[0]:014x}"
        name = storage.write_parquet_file(
            table, folder, stem, row_group_size=block_rows
        )
        ids, labels, vectors = _as_block(table, dimensions)
        min_fn, max_fn = (
            partial(f.reduceat, indices=offsets) for f in (np.minimum, np.maximum)
        )
        location = block_ids, [name] * len(block_ids), range(len(block_ids))
        bounds = list(min_fn(vectors)), list(max_fn(vectors))
        yield *location, *bounds, min_fn(labels), max_fn(labels), min_fn(ids)


def _rebatch_as_tables(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= max_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, max_rows)
            buffer = table.slice(max_rows).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _as_block(table: pa.Table, dimensions: int) -> Block:
    ids = table["vec_id"].to_numpy()
    labels = table["label"].to_numpy()
    return Block(ids, labels, as_matrix(table["vector"], dimensions))


class BlockReader:
    """Reads individual blocks, caching each file's Parquet footer."""

    def __init__(self, folder: str, dimensions: int):
        self._folder = folder
        self._dimensions = dimensions
        self._footers = {}

    def __call__(self, name: str, row_group: int) -> Block:
        with storage.open_file(f"{self._folder}/{name}") as source:
            file = pq.ParquetFile(source, metadata=self._footers.get(name))
            self._footers[name] = file.metadata
            return _as_block(
                file.read_row_group(row_group, use_threads=False), self._dimensions
            )


def score_bounds(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper inner product bounds for each (bounding box, vector) pair."""
    positive = np.maximum(vectors, 0).T
    negative = np.minimum(vectors, 0).T
    return low @ positive + high @ negative, high @ positive + low @ negative
