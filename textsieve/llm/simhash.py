"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first, so any number of exact copies becomes one row, and then
bucketed into cells. The varying bits are split into ``max_distance + 1`` blocks, so two values
within that distance agree on at least one block and share its cell. Oversized cells are split
recursively in the same way. A trie self-join finds all matching pairs within each cell and emits
only a spanning forest.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textsieve.llm.batches import map_batches, with_computed_columns
from textsieve.llm.components import connected_components
from textsieve.llm.hamming import find_spanning_edges
from textsieve.llm.rows import (
    filter_by_keys,
    row_key,
    text_or_empty,
    unique_column_name,
)
from textsieve.operators.relational import lookup_join
from textsieve.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_CELL_ROWS = 4096
SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        chunk = hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(chunk, bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, computed over the full ASCII-lowercased ``text``.

    Words are split on ASCII whitespace. A text shorter than ``shingle_words`` forms a single
    shingle. A text that is null or has no words gets fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs, text_or_empty().cast("binary"), compute_fingerprints, "fingerprint long"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. Regardless of skew, no task
    joins a cell of more than ``max(max_cell_rows, 2 ** max_distance)`` values.
    """
    row_limit = max(max_cell_rows, 1 << max_distance)
    root_cell = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    # Precompute the initial masks: Catalyst would evaluate them per row, not constant-fold them.
    all_bits = fingerprints.sparkSession.range(-1, 0, numPartitions=1)
    (masks,) = all_bits.select(_block_masks(F.col("id"), max_distance + 1)).first()
    cells = _split_cells(
        root_cell.withColumn("blocks", F.lit(np.array(masks, np.int64)))
    )
    leaf_cells = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized_cells = materialize(
            cells.groupBy("fixed", "bits")
            .agg(F.count("*").alias("rows"), varying_bits.alias("varying"))
            .filter(F.col("rows") > row_limit)
            .select(
                "fixed",
                "bits",
                _block_masks(F.col("varying"), max_distance + 1).alias("blocks"),
            )
        )
        if oversized_cells.isEmpty():
            leaf_cells.append(cells)
            break
        cells_with_masks = lookup_join(
            cells, oversized_cells, ["fixed", "bits"], "fingerprint", "left"
        )
        leaf_cells.append(cells_with_masks.filter(F.isnull("blocks")).drop("blocks"))
        cells = materialize(
            _split_cells(cells_with_masks.filter(F.isnotnull("blocks"))).distinct()
        )
    all_cells = reduce(lambda a, b: a.unionByName(b), leaf_cells)
    sorted_cells = all_cells.repartition("fixed", "bits").sortWithinPartitions(
        "fixed", "bits"
    )
    return map_batches(
        sorted_cells, partial(_find_edges_in_batches, max_distance), "a long, b long"
    )


def _block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_blocks`` masks."""
    set_bits = F.filter(
        F.expr("transform(sequence(0, 63), position -> shiftleft(1L, position))"),
        lambda bit: bit.bitwiseAND(bits) != 0,
    )

    def build_mask(block_index: Column) -> Column:
        block_bits = F.filter(
            set_bits, lambda _, index: index % n_blocks == block_index
        )
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def _split_cells(cells: DataFrame) -> DataFrame:
    """Split cells by adding each block to the ``fixed`` mask and recomputing the masked ``bits``."""
    subcells = cells.selectExpr("fingerprint", "fixed", "explode(blocks) AS block")
    subcells = subcells.withColumn("fixed", F.expr("fixed | block"))
    return subcells.selectExpr("fixed", "fingerprint & fixed AS bits", "fingerprint")


def _find_edges_in_batches(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    """Self-join each cell in sorted batches, buffering a batch's last cell until it is complete."""
    buffered_rows = np.empty((0, 3), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("fixed", "bits", "fingerprint")]
        rows = np.concatenate([buffered_rows, np.column_stack(columns)])
        in_last_cell = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        buffered_rows = rows[in_last_cell]
        yield _find_edges_in_cells(rows[~in_last_cell], budget)
    yield _find_edges_in_cells(buffered_rows, budget)


def _find_edges_in_cells(rows: np.ndarray, budget: int) -> list[np.ndarray]:
    if not len(rows):
        return []
    rows = np.unique(rows.view(np.uint64), axis=0)
    cell_starts = np.flatnonzero(
        np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
    )
    return [
        nodes.view(np.int64)
        for nodes in find_spanning_edges(rows[:, 2].copy(), cell_starts, budget)
    ]


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, max_cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each duplicate group's ``first`` key by fingerprint."""
    keyed_docs = with_fingerprints(
        docs.select(row_key().alias("key"), "text"), shingle_words
    )
    fingerprints = materialize(keyed_docs.select("key", "fingerprint"))
    sort_key = F.struct(F.isnull("key.doc_id").alias("no_id"), "key")
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(unique_fingerprints, max_distance, max_cell_rows)
    )
    members = materialize(
        unique_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "rank", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_keys = members.groupBy("component").agg(
        F.min("rank")["key"].alias("first")
    )
    groups = lookup_join(
        members, materialize(canonical_keys), ["component"], "fingerprint"
    )
    return fingerprints, materialize(groups.select("fingerprint", "first"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Duplicate rows are preserved, and texts without words are matched like any others. The minimum
    ignores null ids, so ``component_id`` is null only if every id in the group is null. Empty input
    produces an empty result.
    """
    fingerprints, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, max_cell_rows
    )
    return lookup_join(fingerprints, groups, ["fingerprint"], "key", "left").selectExpr(
        "key.doc_id",
        "fingerprint",
        "coalesce(first.doc_id, key.doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group, preserving all columns.

    Text is shuffled only to deduplicate repeated rows that share the same id.
    """
    fingerprints, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, MAX_CELL_ROWS
    )
    duplicates = materialize(
        lookup_join(fingerprints, groups, ["fingerprint"], "key")
        .groupBy("key", (F.col("key") == F.col("first")).alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = filter_by_keys(docs, duplicates.select("key"), "anti")
    repeated_keys = duplicates.filter("is_first").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "_row")
    deduplicated = (
        filter_by_keys(docs, repeated_keys, "semi")
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduplicated.drop(key_col))
