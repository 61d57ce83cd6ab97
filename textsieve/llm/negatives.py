"""Exact hard negative mining with block pruning.

A hard negative has a different label from its anchor and scores slightly below a positive.
Higher-scoring candidates are more likely to be mislabelled than useful for training. Each positive
therefore defines a score window, and a block is read only if its score bounds overlap a window.
Once a window has k results, its lower bound rises to the k-th best score, since nothing below that
can enter the top k. Positives are retrieved with the same search.

Work is partitioned into tiles, each pairing a few hundred anchors that are adjacent on the
space-filling curve with about a thousand blocks. A task processes one tile at a time and emits
only the top k results per window.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from textsieve.llm import storage
from textsieve.llm.vector_blocks import (
    Block,
    BlockIndex,
    BlockReader,
    as_matrix,
    score_bounds,
)
from textsieve.operators.relational import top_k_per_group
from textsieve.runtime import materialize

# Absolute scores must be below SCORE_LIMIT. Below EXACT_DOUBLE_LIMIT, they are exact as doubles.
SCORE_LIMIT = 1 << 62
EXACT_DOUBLE_LIMIT = 1 << 52

SEARCH_RESULTS_SCHEMA = pa.schema(
    {"anchor": "int64", "window": "int32", "found_id": "int64", "score": "int64"}
)


@dataclass(frozen=True)
class Settings:
    """Mining configuration, including the positives per anchor and negatives per positive.

    A negative must score between ``lowest_share`` and ``highest_share`` times its positive's
    score, inclusive. Tile sizes affect only partitioning, never the result.
    """

    positives: int = 5
    negatives: int = 3
    lowest_share: Fraction = Fraction(50, 100)
    highest_share: Fraction = Fraction(95, 100)
    tile_anchors: int = 512
    tile_blocks: int = 1024


def mine_hard_negatives(
    anchors: DataFrame, index: BlockIndex, settings: Settings = Settings()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and scores.

    ``anchors`` holds rows produced by :func:`~textsieve.llm.vector_blocks.quantise`. Scores are
    integer inner products with the anchor, ranked in descending order with ties broken by the
    smaller id. Positives share the anchor's label but have a different id. A positive that scores
    below zero has an empty window, and anchors or positives without negatives are omitted.
    Neither anchors nor candidates are deduplicated. The result is empty if either input is empty,
    and the job fails if scores could overflow 62 bits.
    """
    keyed_anchors = index.curve.with_keys(anchors.select("vec_id", "label", "vector"))
    indexed_anchors = materialize(
        keyed_anchors.withColumn("anchor", F.monotonically_increasing_id())
    )
    tiles = _Tiles(indexed_anchors, index, settings)

    unbounded_window = {
        "floors": F.lit([-SCORE_LIMIT]),
        "ceilings": F.lit([SCORE_LIMIT]),
    }
    positive_matches = tiles.search(
        tiles.anchors.withColumns(unbounded_window), True, settings.positives
    )
    ranked_list = F.sort_array(F.collect_list(F.struct("rank", "found_id", "score")))
    positives = materialize(
        positive_matches.groupBy("anchor").agg(ranked_list.alias("positives"))
    )
    with_positives = tiles.anchors.join(positives, "anchor")

    def build_bound_expr(rounding_fn: str, ratio: Fraction) -> str:
        scaled_score = (
            f"CAST(score AS DECIMAL(19)) * {ratio.numerator} / {ratio.denominator}"
        )
        return f"transform(positives.score, score -> bigint({rounding_fn}({scaled_score})))"

    windows = {
        "floors": F.expr(build_bound_expr("ceil", settings.lowest_share)),
        "ceilings": F.expr(build_bound_expr("floor", settings.highest_share)),
    }
    negatives = tiles.search(
        with_positives.withColumns(windows), False, settings.negatives
    )
    return negatives.join(with_positives, "anchor").selectExpr(
        "vec_id AS anchor_id",
        "positives[window].found_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )


class _Tiles:
    """Anchors bucketed into groups and zone maps bucketed into shards, both in curve order."""

    def __init__(self, anchors: DataFrame, index: BlockIndex, settings: Settings):
        order_cols = "key", "anchor"
        self.anchors, self._groups = _assign_range_buckets(
            anchors, "group", settings.tile_anchors, *order_cols
        )
        self._zones, self._shards = _assign_range_buckets(
            index.zones, "shard", settings.tile_blocks, "block"
        )
        self._folder = index.folder
        self._dimensions = len(index.curve.low)

    def search(self, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` matches per anchor and score window (``floors`` to ``ceilings``)."""
        folder = self._folder
        dimensions = self._dimensions

        def process_tile(anchors: pa.Table, zones: pa.Table) -> pa.Table:
            return search_tile(
                anchors, zones, BlockReader(folder, dimensions), same_label, k
            )

        def replicate_to_tiles(
            df: DataFrame, replica_col: str, num_replicas: int
        ) -> GroupedData:
            replicated = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            num_partitions = min(2 * self._groups * self._shards, storage.MAX_TASKS)
            return replicated.repartition(num_partitions, "group", "shard").groupBy(
                "group", "shard"
            )

        projected = queries.select(
            "group", "anchor", "vec_id", "label", "vector", "floors", "ceilings"
        )
        tiles = replicate_to_tiles(projected, "shard", self._shards).cogroup(
            replicate_to_tiles(self._zones, "group", self._groups)
        )
        matches = tiles.applyInArrow(
            process_tile, from_arrow_schema(SEARCH_RESULTS_SCHEMA)
        )
        return top_k_per_group(
            matches, ["anchor", "window"], [F.desc("score"), F.asc("found_id")], k
        )


def _assign_range_buckets(
    df: DataFrame, bucket_col: str, bucket_size: int, *order_cols: str
) -> tuple[DataFrame, int]:
    """Assign rows to buckets of about ``bucket_size`` and return them with the max bucket count."""
    num_buckets = max(-(-df.count() // bucket_size), 1)
    bucketed = df.repartitionByRange(num_buckets, *order_cols).withColumn(
        bucket_col, F.spark_partition_id()
    )
    return (
        materialize(bucketed.withColumn(bucket_col, F.col(bucket_col) % num_buckets)),
        num_buckets,
    )


def search_tile(
    anchors: pa.Table,
    zones: pa.Table,
    read_block: Callable[[str, int], Block],
    same_label: bool,
    k: int,
) -> pa.Table:
    """Search blocks by descending mean upper bound, skipping those that cannot improve a window."""
    if not len(anchors) or not len(zones):
        return SEARCH_RESULTS_SCHEMA.empty_table()
    dimensions = len(zones["low"][0])
    low, high = (as_matrix(zones[bound], dimensions) for bound in ("low", "high"))
    vectors = as_matrix(anchors["vector"], dimensions)
    dtype = _choose_exact_dtype(vectors, low, high)
    vectors = vectors.astype(dtype)
    lower_bounds, upper_bounds = score_bounds(
        vectors, low.astype(dtype), high.astype(dtype)
    )
    ids = anchors["vec_id"].to_numpy()
    labels = anchors["label"].to_numpy()
    top_k = _WindowTopK(anchors, k)
    zone_metadata = zones.drop_columns(["low", "high"]).to_pylist()
    for zone_index in np.argsort(-upper_bounds.mean(axis=1), kind="stable"):
        zone = zone_metadata[zone_index]
        if same_label:
            may_match = (zone["low_label"] <= labels) & (labels <= zone["high_label"])
        else:
            may_match = (zone["low_label"] != labels) | (labels != zone["high_label"])
        may_improve = top_k.open_to(
            lower_bounds[zone_index], upper_bounds[zone_index], zone["low_id"]
        )
        if len(anchor_indices := np.flatnonzero(may_match & may_improve)):
            block = read_block(zone["file"], zone["row_group"])
            scores = vectors[anchor_indices] @ block.vectors.astype(dtype).T
            eligible = (labels[anchor_indices, None] == block.labels) == same_label
            row, column = np.nonzero(eligible & top_k.spanning(anchor_indices, scores))
            not_self_match = (
                block.ids[column] != ids[anchor_indices[row]]
                if same_label
                else slice(None)
            )
            row = row[not_self_match]
            column = column[not_self_match]
            top_k.offer(
                anchor_indices[row],
                scores[row, column].astype(np.int64),
                block.ids[column],
            )
    return top_k.finds(anchors["anchor"])


def _choose_exact_dtype(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> type:
    """Return float64, which multiplies much faster, if all dot products stay exact, else int64."""
    max_abs_coords = np.abs(np.vstack([low, high]), dtype=np.float64).max(axis=0)
    max_abs_score = (np.abs(vectors, dtype=np.float64) @ max_abs_coords).max()
    if max_abs_score >= SCORE_LIMIT:
        raise OverflowError(
            "Scores would not fit in 62 bits; quantise with a smaller scale"
        )
    return np.float64 if max_abs_score < EXACT_DOUBLE_LIMIT else np.int64


class _WindowTopK:
    """Running top-k matches, indexed by anchor, window and rank.

    Unfilled ranks hold a sentinel: a score just below the window's floor and an id that wins every
    tie. The last rank is therefore always the threshold a candidate must beat.
    """

    def __init__(self, anchors: pa.Table, k: int):
        num_windows = pc.max(pc.list_value_length(anchors["floors"])).as_py()
        self._floors = as_matrix(anchors["floors"], num_windows, SCORE_LIMIT)
        self._ceilings = as_matrix(anchors["ceilings"], num_windows, -SCORE_LIMIT)
        self._scores = np.repeat(self._floors[..., None] - 1, k, axis=2)
        self._ids = np.full_like(self._scores, np.iinfo(np.int64).min)

    def _beats_last(
        self,
        anchor_indices: np.ndarray | slice,
        scores: np.ndarray,
        ids: np.ndarray | int,
    ) -> np.ndarray:
        kth_score = self._scores[anchor_indices, :, -1]
        kth_id = self._ids[anchor_indices, :, -1]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def open_to(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, low_id: int
    ) -> np.ndarray:
        """Return a mask of anchors with a window that a block with these bounds could improve."""
        best_possible = np.minimum(
            upper_bounds.astype(np.int64)[:, None], self._ceilings
        )
        in_range = lower_bounds[:, None] <= best_possible
        return (in_range & self._beats_last(slice(None), best_possible, low_id)).any(
            axis=1
        )

    def spanning(self, anchor_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a mask of scores within the overall range of their anchor's windows."""
        min_threshold = self._scores[anchor_indices, :, -1].min(axis=1, keepdims=True)
        return (scores >= min_threshold) & (
            scores <= self._ceilings[anchor_indices].max(axis=1, keepdims=True)
        )

    def offer(
        self, anchor_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge each candidate into those of its anchor's windows where it ranks in the top k."""
        within_ceiling = scores[:, None] <= self._ceilings[anchor_indices]
        row, window = np.nonzero(
            within_ceiling
            & self._beats_last(anchor_indices, scores[:, None], ids[:, None])
        )
        _, num_windows, k = self._scores.shape
        candidate_windows = anchor_indices[row] * num_windows + window
        updated_windows = np.unique(candidate_windows)
        best_scores = self._scores.reshape(-1, k)
        best_ids = self._ids.reshape(-1, k)
        window_keys = np.concatenate([np.repeat(updated_windows, k), candidate_windows])
        scores = np.concatenate([best_scores[updated_windows].ravel(), scores[row]])
        ids = np.concatenate([best_ids[updated_windows].ravel(), ids[row]])
        order = np.lexsort((ids, -scores, window_keys))
        top_indices = order[
            window_keys[order].searchsorted(updated_windows)[:, None] + np.arange(k)
        ]
        best_scores[updated_windows], best_ids[updated_windows] = (
            scores[top_indices],
            ids[top_indices],
        )

    def finds(self, anchor_ids: pa.ChunkedArray) -> pa.Table:
        filled = self._scores >= self._floors[..., None]
        anchor, window, _ = np.nonzero(filled)
        columns = [
            anchor_ids.take(anchor),
            window,
            self._ids[filled],
            self._scores[filled],
        ]
        return pa.table(columns, schema=SEARCH_RESULTS_SCHEMA)
