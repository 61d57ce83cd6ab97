"""Merkle manifest with a root hash covering all rows of a dataset and per-row inclusion proofs.

Each source has a Merkle tree over its rows, and a top-level tree combines the per-source roots
(subroots). Trees are stored as aligned blocks of a few thousand leaves (:mod:`textsieve.llm.veb`).
The block roots of one tier are the leaves of the next, until a single block remains. Proofs are
propagated down the tiers from each block to its children. Tasks therefore work on individual
blocks regardless of the size or number of sources, and document text is never shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import storage
from textsieve.llm.batches import to_list_array, map_batches, to_raw_bytes
from textsieve.llm.veb import DIGEST_BYTES, HashTree, tree_height
from textsieve.operators.relational import prefilter, salted_join
from textsieve.runtime import dataframe_from_rows, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# With an arity of 3, a block has 6,561 leaves and takes 315 KB.
BLOCK_HEIGHT = 8
PROOFS_PER_BATCH = 2048

TREE_PARAMETERS = ("fields", "arity", "block_height")
FORESTS = ("row_blocks", "source_blocks")
HEAD_SCHEMA = (
    "root string, fields array<string>, arity int, block_height int, row_tiers int,"
    " source_tiers int"
)
BLOCK_SCHEMA = "tree struct<source: string>, block long, n_leaves int, height int, root binary, nodes binary"
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte count>:<value>`` or "-" if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(part, F.lit("-")) for part in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its inclusion proof. No manifest is required."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling hashes, ordered leaf to root and left to right."""
    levels = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(levels, ""), 256)


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored in ``<folder>/tier=<number>``, keyed by a struct for null-safe joins."""

    spark: SparkSession
    folder: str
    arity: int
    block_height: int

    def build(self, leaves: DataFrame) -> int:
        """Write trees from ``tree``, ``position`` and ``digest`` rows and return the tier count."""
        num_tiers, needs_next_tier = 0, True
        while needs_next_tier:
            blocks = storage.commit_files(
                self._hashed(leaves), f"{self.folder}/tier={num_tiers}"
            )
            leaves = _blocks_to_leaves(blocks)
            num_tiers = num_tiers + 1
            needs_next_tier = not blocks.filter("block > 0").isEmpty()
        return num_tiers

    def faults(self, num_tiers: int, leaves: DataFrame) -> Iterator[DataFrame]:
        """Rehash each tier from its leaves and yield the ``tree`` and ``block`` of any mismatches.

        A position with multiple digests or a malformed one is hashed as zeros to force a mismatch.
        """
        is_valid = f"count(*) = 1 AND length(min(digest)) = {DIGEST_BYTES}"
        digest = F.expr(
            f"IF({is_valid}, min(digest), X'{'00' * DIGEST_BYTES}') AS digest"
        )
        for stored in map(self.tier, range(num_tiers)):
            rebuilt = self._hashed(leaves.groupBy("tree", "position").agg(digest))
            hashed_dfs = (
                df.withColumn("nodes", F.sha2("nodes", 256)) for df in (rebuilt, stored)
            )
            yield _diff_row_counts(*hashed_dfs).select("tree", "block")
            leaves = _blocks_to_leaves(stored)

    def tier(self, tier_index: int) -> DataFrame:
        return self.spark.read.schema(BLOCK_SCHEMA).parquet(
            f"{self.folder}/tier={tier_index}"
        )

    def prove(
        self, num_tiers: int, subroot_proofs: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Return the ``proof`` and ``subroot`` for each target (``tree``, ``position``, ``row``).

        ``subroot_proofs`` holds the ``subroot`` of each ``tree`` and the ``proof`` of that subroot.
        """
        parents = subroot_proofs.select(
            "tree", F.lit(0).alias("block"), "subroot", "proof"
        )
        for tier_index in range(num_tiers - 1, 0, -1):
            children = self.tier(tier_index - 1).selectExpr(
                "tree", "block AS position", "block AS row"
            )
            parents = self._hand_down(tier_index, parents, children).withColumnRenamed(
                "row", "block"
            )
        return self._hand_down(0, parents, targets)

    def _hand_down(
        self, tier_index: int, parents: DataFrame, targets: DataFrame
    ) -> DataFrame:
        join_inputs = self._by_block(targets, "row"), self.tier(tier_index), parents
        # Force a sort-merge join: rows are few but large, so row count understates broadcast size.
        blocks = reduce(
            lambda a, b: a.join(b.hint("merge"), ["tree", "block"]), join_inputs
        )
        row_type = targets.schema["row"].dataType.simpleString()
        schema = f"tree struct<source: string>, subroot string, row {row_type}, proof {PROOF_TYPE}"
        return map_batches(blocks, partial(_build_block_proofs, self.arity), schema)

    def _hashed(self, leaves: DataFrame) -> DataFrame:
        hash_blocks = partial(_hash_blocks, self.arity, self.block_height)
        return map_batches(self._by_block(leaves, "digest"), hash_blocks, BLOCK_SCHEMA)

    def _by_block(self, leaves: DataFrame, value_col: str) -> DataFrame:
        block_size = self.arity**self.block_height
        member = F.struct(
            (F.col("position") % block_size).alias("slot"),
            F.col(value_col).alias("value"),
        )
        blocks = leaves.groupBy("tree", F.expr(f"position DIV {block_size} AS block"))
        return blocks.agg(F.sort_array(F.collect_list(member)).alias("members"))


def _blocks_to_leaves(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("tree", "block AS position", "root AS digest")


def _union_with_signed_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn("copies", F.lit(1)).unionByName(
        right.withColumn("copies", F.lit(-1))
    )


def _diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``copies`` as the left count minus the right count."""
    grouped = _union_with_signed_counts(left, right).groupBy(*left.columns)
    return grouped.agg(F.sum("copies").alias("copies")).filter("copies <> 0")


def _hash_blocks(
    arity: int, full_height: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    """Hash blocks, using minimum height for a tree's first block and full height for the rest."""
    for batch in batches:
        block_rows = []
        for block_id, members in zip(batch["block"].to_pylist(), batch["members"]):
            leaves = to_raw_bytes(members.values.field("value"))[0].reshape(
                -1, DIGEST_BYTES
            )
            height = full_height if block_id else tree_height(len(leaves), arity)
            tree = HashTree.build(leaves, height, arity)
            block_rows.append((len(leaves), height, tree.root, tree.nodes.tobytes()))
        yield batch["tree"], batch["block"], *zip(*block_rows)


def _build_block_proofs(
    arity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        tree_args = (block[name][0].as_py() for name in ("nodes", "n_leaves", "height"))
        tree, block_proof = HashTree(*tree_args, arity), block["proof"].flatten()
        targets = block["members"].flatten()
        for start in range(0, len(targets), PROOFS_PER_BATCH):
            slots, rows = targets.slice(start, PROOFS_PER_BATCH).flatten()
            count, zero_indices = len(rows), np.zeros(len(rows), np.int64)
            steps = [
                *(
                    tree.siblings(slots.to_numpy(), level)
                    for level in range(tree.height)
                ),
                *(
                    block_proof.take(zero_indices + level)
                    for level in range(len(block_proof))
                ),
            ]
            leaf_major_order = (
                np.arange(count * len(steps)).reshape(len(steps), count).T.ravel()
            )
            proofs = pa.concat_arrays([*steps, block_proof[:0]]).take(leaf_major_order)
            shared_columns = block["tree"].take(zero_indices), block["subroot"].take(
                zero_indices
            )
            yield *shared_columns, rows, to_list_array(
                proofs, np.arange(count + 1) * len(steps)
            )


def _with_positions(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add a zero-based ``position`` within each ``tree`` without sending a whole tree to one task.

    Rows are range-partitioned and sorted, then offset by their tree's count in earlier partitions.
    """
    sort_keys = "tree", *order_cols, "copy"
    sorted_df = materialize(
        df.withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("tree", "range").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    preceding_count = "sum(size) OVER (PARTITION BY tree ORDER BY range) - size"
    offsets = partition_stats.selectExpr(
        "tree", "range", f"{preceding_count} - first AS shift"
    )
    position = F.expr("number + shift AS position")
    return sorted_df.join(offsets, ["tree", "range"]).select(*df.columns, position)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            F.struct(F.col("source").cast("string").alias("source")).alias("tree"),
            F.unhex(leaf_digest(fields)).alias("digest"),
        )
    )


def _to_hex(digest_col: str) -> Column:
    return F.lower(F.hex(digest_col))


def _find_unmatched_leaves(leaves: DataFrame, other_leaves: DataFrame) -> DataFrame:
    leaf_dfs = (df.select("doc_id", "tree", "digest") for df in (leaves, other_leaves))
    unmatched = _diff_row_counts(*leaf_dfs).filter("copies > 0")
    return unmatched.select(
        "doc_id", "tree.source", _to_hex("digest").alias("leaf"), "copies"
    )


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    arity: int = ARITY,
    block_height: int = BLOCK_HEIGHT,
) -> "Manifest":
    """Write a Merkle manifest over the ``fields`` of every row to a new ``folder``.

    Within a ``source``, leaves are sorted by ``doc_id``. Each group of ``arity`` consecutive nodes
    (the last may be smaller) is hashed into a parent until one node remains. Sources are sorted
    in byte order. Null sources and ids sort first, ties on id are broken by leaf digest, and each
    duplicate row gets its own leaf. Text is hashed in full in the JVM, and an empty string hashes
    differently from null. Other columns are ignored. An empty table has no root.
    ``block_height`` does not affect any digest.
    """
    if arity < 2 or block_height < 1:
        raise ValueError(
            "A node needs at least two children, and a block at least one level"
        )
    spark = docs.sparkSession
    row_forest, source_forest = (
        _Forest(spark, f"{folder}/{name}", arity, block_height) for name in FORESTS
    )
    leaves = _with_positions(_build_leaves(docs, fields), "doc_id", "digest")
    row_tiers = row_forest.build(storage.commit_files(leaves, f"{folder}/entries"))
    subroots = row_forest.tier(row_tiers - 1).selectExpr(
        "named_struct('source', string(NULL)) AS tree",
        "tree AS subtree",
        "root AS digest",
    )
    leaves = _with_positions(subroots, "subtree")
    source_tiers = source_forest.build(
        storage.commit_files(leaves, f"{folder}/subroots")
    )
    root_row = source_forest.tier(source_tiers - 1).select(_to_hex("root")).first()
    head = (
        root_row and root_row[0],
        list(fields),
        arity,
        block_height,
        row_tiers,
        source_tiers,
    )
    storage.commit_files(
        dataframe_from_rows(spark, [head], HEAD_SCHEMA), f"{folder}/head"
    )
    return Manifest(spark, folder)


class Manifest:
    """Reader for a saved manifest. The folder stores no paths, so it can ship with the dataset."""

    def __init__(self, spark: SparkSession, folder: str):
        self._head = spark.read.schema(HEAD_SCHEMA).parquet(f"{folder}/head").first()
        shape = self._head.arity, self._head.block_height
        self._rows, self._sources = (
            _Forest(spark, f"{folder}/{n}", *shape) for n in FORESTS
        )
        self._entries = spark.read.parquet(f"{folder}/entries")
        self._subroots = spark.read.parquet(f"{folder}/subroots")
        self.root: str | None = self._head.root

    def proofs(self, targets: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

        For each level, a proof lists the hex-encoded siblings ``before`` and ``after`` the path.
        If ``targets`` is given, only rows matching it on ``doc_id`` are returned. Unknown ids are
        ignored.
        """
        entries = self._entries
        return self._prove(
            entries if targets is None else entries.join(targets, "doc_id", "semi")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with a ``folded_root`` recomputed from each row in ``docs``.

        A row is ``verified`` if ``folded_root`` equals the manifest root. For a modified or deleted
        row, the root is computed from the smallest current leaf with the same id, or from null if
        there is none. Duplicate rows all pass as long as one copy remains; use :meth:`missing` to
        count deleted copies.
        """
        join_key = F.struct("doc_id").alias("identity")
        current_leaves = _build_leaves(docs, self._head.fields)
        current_digests = current_leaves.select(
            "digest", F.col("digest").alias("intact")
        ).distinct()
        min_digest_by_id = current_leaves.groupBy(join_key).agg(
            F.min("digest").alias("namesake")
        )
        matched = materialize(
            salted_join(self._entries, current_digests, ["digest"], "position", "left")
        )
        with_fallback = salted_join(
            matched.select("*", join_key),
            min_digest_by_id,
            ["identity"],
            "position",
            "left",
        )
        proofs = self._prove(
            with_fallback.withColumn("found", F.coalesce("intact", "namesake")), "found"
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(_to_hex("found"), F.col("proof"))
        )
        return recomputed.drop("found").withColumn(
            "verified", F.expr("folded_root <=> root")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf`` and ``copies`` for added or modified rows.

        Extra copies of a row in the manifest count as added.
        """
        return _find_unmatched_leaves(
            _build_leaves(docs, self._head.fields), self._entries
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return entries deleted or modified in ``docs``, with the schema of :meth:`unlisted`."""
        return _find_unmatched_leaves(
            self._entries, _build_leaves(docs, self._head.fields)
        )

    def audit(self, published_root: str | None) -> DataFrame:
        """Return the ``part``, ``source`` and ``block`` of any corrupt or tampered manifest data.

        A proof shows that the root covers a row, but not that the manifest lists every such row.
        The audit therefore recomputes all hashes from the entries up to ``published_root``, which
        must come from a trusted source (None for an empty dataset). If this result,
        :meth:`missing` and :meth:`unlisted` are all empty, the dataset matches the published one.
        """
        head, mismatches = self._head, {}
        forest_mismatches = (
            self._rows.faults(head.row_tiers, self._entries),
            self._sources.faults(head.source_tiers, self._subroots),
        )
        for name, tier_mismatches in zip(FORESTS, forest_mismatches):
            mismatches |= {
                f"{name}/tier={i}": df for i, df in enumerate(tier_mismatches)
            }
        subroots = self._rows.tier(head.row_tiers - 1).select("tree", "root")
        recorded_subroots = self._subroots.selectExpr(
            "subtree AS tree", "digest AS root"
        )
        mismatches["subroots"] = _diff_row_counts(subroots, recorded_subroots)
        expected_root, head_root = (
            dataframe_from_rows(self._rows.spark, [(root,)], "root string").dropna()
            for root in (published_root, self.root)
        )
        tree_root = self._sources.tier(head.source_tiers - 1).select(
            _to_hex("root").alias("root")
        )
        mismatches["head"] = _diff_row_counts(tree_root, expected_root).union(
            _diff_row_counts(head_root, expected_root)
        )
        tagged_dfs = (
            df.withColumn("part", F.lit(part)) for part, df in mismatches.items()
        )
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )
        return combined.select("part", "tree.source", "block").distinct()

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return the rows that differ from a previous release, with their net change in ``copies``.

        Only the manifests are read. A modified row appears as one removed ``leaf`` and one added.
        Blocks with the same root in both releases are skipped when comparing entries.
        """
        if any(self._head[name] != previous._head[name] for name in TREE_PARAMETERS):
            raise ValueError(
                f"Manifests can only be compared if they agree in {', '.join(TREE_PARAMETERS)}"
            )

        net_copies = F.sum("copies").alias("copies")
        blocks = _union_with_signed_counts(
            self._rows.tier(0), previous._rows.tier(0)
        ).groupBy("tree", "block", "root")
        changed_blocks = materialize(
            blocks.agg(net_copies).filter("copies <> 0").select("tree", "block")
        )
        block = F.expr(f"position DIV {self._head.arity**self._head.block_height}")
        entries = _union_with_signed_counts(
            self._entries, previous._entries
        ).withColumn("block", block)
        grouped = prefilter(entries, changed_blocks, ["tree", "block"]).groupBy(
            "tree", "digest"
        )
        changes = grouped.agg(F.min("doc_id").alias("doc_id"), net_copies).filter(
            "copies <> 0"
        )
        return changes.select(
            "doc_id", "tree.source", _to_hex("digest").alias("leaf"), "copies"
        )

    def _prove(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        row_tiers = self._head.row_tiers
        source_tiers = self._head.source_tiers
        root_proof = self._sources.tier(source_tiers - 1).select(
            "tree",
            _to_hex("root").alias("subroot"),
            F.array().cast(PROOF_TYPE).alias("proof"),
        )
        subroots = self._subroots.withColumn("row", F.struct("subtree", "digest"))
        subroot_proofs = self._sources.prove(source_tiers, root_proof, subroots).select(
            F.col("row.subtree").alias("tree"),
            _to_hex("row.digest").alias("subroot"),
            "proof",
        )
        targets = entries.withColumn("row", F.struct("doc_id", "digest", *extra_cols))
        return self._rows.prove(row_tiers, subroot_proofs, targets).select(
            "row.doc_id",
            "tree.source",
            _to_hex("row.digest").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            *(f"row.{name}" for name in extra_cols),
        )
